"""Column expressions used across the operators; all are built-in Spark functions."""

from ordertide.functions.money import (
    amount_from_cents,
    avg_amount_half_up,
    price_cents,
    revenue_cents,
)
from ordertide.functions.timekeys import (
    iso_text,
    minute_label,
    minute_start,
    clock_minute_label,
    minute_of_day,
    clock_label,
)

__all__ = [
    "amount_from_cents",
    "avg_amount_half_up",
    "price_cents",
    "revenue_cents",
    "iso_text",
    "minute_label",
    "minute_start",
    "clock_minute_label",
    "minute_of_day",
    "clock_label",
]
