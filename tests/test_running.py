"""Running windows against a brute-force ordering, with a hot user and tiny ranges."""

from __future__ import annotations

import random

from ordertide.operators import running as rn
from ordertide.sources.decode import decode_orders
from ordertide.sources.topics import topic_messages
from tests.util import messages, order_json


def _orders(spark, n=300):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 9)}"
        second = rnd.randint(0, 50)  # many equal event times
        price = round(rnd.uniform(-5, 50), 3)
        rows.append((rnd.randint(0, 3), i, f"2026-03-02 00:00:{second:02d}", None,
                     order_json(f"ORD-{i}", user, "P", rnd.randint(1, 4), price)))
    return decode_orders(topic_messages(messages(spark, rows)))


def test_running_user_orders_matches_brute_force(spark):
    orders = _orders(spark)
    expected = {}
    counts = {}
    for row in sorted(orders.collect(), key=lambda r: (r.event_ts, r.kafka_partition, r.kafka_offset)):
        counts[row.user_id] = counts.get(row.user_id, 0) + 1
        expected[(row.kafka_partition, row.kafka_offset)] = counts[row.user_id]
    got = {(r.kafka_partition, r.kafka_offset): r.user_order_no
           for r in rn.running_user_orders(orders, ranges=5).collect()}
    assert got == expected


def test_running_totals_matches_brute_force(spark):
    from decimal import ROUND_HALF_UP, Decimal

    orders = _orders(spark)
    expected = {}
    n = 0
    cents = 0
    for row in sorted(orders.collect(), key=lambda r: (r.event_ts, r.kafka_partition, r.kafka_offset)):
        unit = int((Decimal(repr(row.price)) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        n += 1
        cents += unit * row.quantity
        expected[(row.kafka_partition, row.kafka_offset)] = (n, cents)
    got = {(r.kafka_partition, r.kafka_offset): (r.order_no, r.cum_revenue_cents)
           for r in rn.running_totals(orders, ranges=4).collect()}
    assert got == expected
