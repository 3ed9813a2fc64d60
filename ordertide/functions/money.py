"""Money arithmetic in exact integer cents.

Unit prices arrive as binary doubles.  An order's revenue is the unit price
rounded half away from zero to cents, times the quantity; sums are taken over
``bigint`` cents, which is exact and stays inside whole-stage code generation.
Spark's ANSI arithmetic raises on overflow rather than wrapping, so a total is
either exact or the job fails loudly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_cents(price: Column | str) -> Column:
    """Unit price in cents, rounded half away from zero.

    A double is converted to decimal through its shortest decimal text, so a
    price written as ``2.675`` becomes 268 cents, as the written value says.
    """
    price = F.col(price) if isinstance(price, str) else price
    return (price.cast("decimal(38,2)") * F.lit(100)).cast("bigint")


def revenue_cents(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Revenue of one order in cents: rounded unit price times quantity."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price_cents(price) * quantity


def amount_from_cents(cents: Column | str) -> Column:
    """Cents as a double amount with two decimals (the nearest double)."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    return cents.cast("double") / F.lit(100.0)


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of integers: ``(a - pmod(a, b)) / b`` in decimal arithmetic."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("bigint")


def avg_amount_half_up(total_cents: Column | str, count: Column | str) -> Column:
    """Average per item, rounded half away from zero to cents, as a double.

    Integer arithmetic only: ``sign(t) * ((2|t| + n) div 2n)`` cents, so no
    intermediate rounding can move a value across a half-cent.  Zero items give 0.
    """
    t = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    n = F.col(count) if isinstance(count, str) else count
    cents = F.signum(t).cast("bigint") * int_div(F.abs(t) * 2 + n, n * 2)
    return F.when(n > 0, amount_from_cents(cents)).otherwise(F.lit(0.0))


def ratio_amount(total_cents: Column | str, count: Column | str) -> Column:
    """Unrounded average amount per item; 0 when there are no items."""
    t = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, t.cast("double") / (n.cast("double") * F.lit(100.0))).otherwise(F.lit(0.0))


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to one decimal; 0 when whole is 0.

    Computed as tenths of a percent in integer arithmetic for non-negative counts.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    tenths = int_div(p * 2000 + w, w * 2)
    return F.when(w > 0, tenths.cast("double") / F.lit(10.0)).otherwise(F.lit(0.0))
