"""The six-order case and empty input, checked by hand."""

from __future__ import annotations

import datetime as dt

from ordertide.operators import metrics as m
from ordertide.operators import reports
from ordertide.sources.decode import decode_orders
from ordertide.sources.topics import topic_messages
from tests.util import messages, six_orders


def _orders(spark):
    return decode_orders(topic_messages(six_orders(spark)))


def test_summary(spark):
    row = m.metrics_summary(_orders(spark), dt.datetime(2024, 1, 3)).first()
    assert (row.total_orders, row.total_revenue, row.avg_order_value) == (6, 4701.50, 783.58)
    assert m.distinct_users(_orders(spark)).first().users == 3
    assert m.distinct_products(_orders(spark)).first().products == 4


def test_per_user_and_product(spark):
    users = {r.user_id: r.orders for r in m.orders_by_user(_orders(spark)).collect()}
    assert users == {"user_1": 3, "user_2": 2, "user_3": 1}
    prods = {r.product: (r.orders, r.revenue) for r in m.product_metrics(
        m.orders_by_product(_orders(spark)), m.revenue_cents_by_product(_orders(spark))).collect()}
    assert prods == {"Laptop": (1, 2000.0), "Phone": (3, 1501.5), "Tablet": (1, 600.0), "Watch": (1, 600.0)}


def test_top_products_break_ties_by_name(spark):
    top = m.top_products(m.revenue_cents_by_product(_orders(spark)), 3).collect()
    assert [(r.rank_no, r.product) for r in top] == [(1, "Laptop"), (2, "Phone"), (3, "Tablet")]


def test_throughput_keys(spark):
    per_minute = sorted((r.minute_start, r.orders) for r in m.throughput_per_minute(_orders(spark)).collect())
    assert [n for _, n in per_minute] == [2, 1, 1, 1, 1]
    clock = {r.minute_label: r.orders for r in m.throughput_by_clock_minute(_orders(spark)).collect()}
    assert clock == {"00:00": 1, "00:02": 1, "23:58": 3, "23:59": 1}
    recent = m.recent_throughput(m.throughput_per_minute(_orders(spark)), 2).collect()
    assert [r.orders for r in recent] == [1, 1] and recent[0].minute_start < recent[1].minute_start


def test_collect_metrics_grains_add_up(spark):
    rows = m.metrics_rows(m.collect_metrics(_orders(spark))).collect()
    by_grain = {}
    for r in rows:
        by_grain.setdefault(r.grain, []).append(r)
    total = by_grain["global"][0]
    assert (total.group_key, total.orders, total.revenue) == (None, 6, 4701.5)
    for grain in ("user", "product", "minute"):
        assert sum(r.orders for r in by_grain[grain]) == 6
        assert round(sum(r.revenue for r in by_grain[grain]), 2) == 4701.5


def test_empty_input(spark):
    empty = _orders(spark).limit(0)
    row = m.metrics_summary(empty, dt.datetime(2024, 1, 3)).first()
    assert (row.total_orders, row.total_revenue, row.avg_order_value) == (0, 0.0, 0.0)
    assert m.orders_by_user(empty).count() == 0
    rows = m.metrics_rows(m.with_global_row(spark, m.collect_metrics(empty))).collect()
    assert [(r.grain, r.orders, r.revenue) for r in rows] == [("global", 0, 0.0)]
    rows = m.metrics_rows(m.collect_metrics(empty, always_global=True)).collect()
    assert [(r.grain, r.group_key, r.orders, r.revenue) for r in rows] == [("global", None, 0, 0.0)]
    panels = reports.dashboard_from_metrics(m.collect_metrics(empty, always_global=True)).collect()
    assert sorted((r.label, r.value) for r in panels) == [
        ("avg_order_value", 0.0), ("products", 0.0), ("total_orders", 0.0), ("total_revenue", 0.0)]
    report = reports.metrics_report(m.product_totals(empty)).first()
    assert (report.total_orders, report.avg_order_value, report.top_products) == (0, 0.0, [])


def test_product_join_fills_missing_side(spark):
    counts = spark.createDataFrame([("Laptop", 2)], "product string, orders long")
    revenue = spark.createDataFrame([("Phone", 10.0)], "product string, revenue double")
    rows = {r.product: (r.orders, r.revenue) for r in m.product_metrics(counts, revenue).collect()}
    assert rows == {"Laptop": (2, 0.0), "Phone": (0, 10.0)}
    keys = sorted(r.product for r in m.product_keys(counts, revenue).collect())
    assert keys == ["Laptop", "Phone"]


def test_revenue_rounds_price_half_away_from_zero(spark):
    rows = messages(spark, [
        (0, 1, "2026-03-02 00:00:00", None,
         '{"order_id":"a","user_id":"u","product":"p","quantity":3,"price":19.9951}'),
        (0, 2, "2026-03-02 00:00:00", None,
         '{"order_id":"b","user_id":"u","product":"p","quantity":2,"price":-12.5}'),
        (0, 3, "2026-03-02 00:00:00", None,
         '{"order_id":"c","user_id":"u","product":"p","quantity":1,"price":2.675}'),
    ])
    got = {r.order_id: r.revenue for r in m.order_revenue(decode_orders(topic_messages(rows))).collect()}
    assert got == {"a": 60.0, "b": -25.0, "c": 2.68}


def test_always_global_matches_the_global_row_fallback(spark):
    orders = _orders(spark)
    plain = m.metrics_rows(m.with_global_row(spark, m.collect_metrics(orders))).collect()
    marked = m.metrics_rows(m.collect_metrics(orders, always_global=True)).collect()
    assert sorted(map(tuple, plain), key=str) == sorted(map(tuple, marked), key=str)


def test_labels_in_an_hour_that_the_session_zone_skips(spark):
    from ordertide.functions.timekeys import clock_minute_label, iso_text, minute_label
    from tests.util import ts

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(ts("2026-03-08 02:46:07.000123"),), (None,)], "t timestamp")
        got = rows.select(minute_label("t"), clock_minute_label("t"), iso_text("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [("2026-03-08 02:46", "02:46", "2026-03-08T02:46:07.000123"), (None, None, None)]
