"""JSON exports parse back to the batch results they render."""

from __future__ import annotations

import json

from ordertide.functions.timekeys import minute_label
from ordertide.operators import metrics as m
from ordertide.plans import metrics as plans
from ordertide.plans.inputs import load_orders


def _doc(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return json.loads(rows[0].doc)


def test_users_export_round_trips(spark, odd_dir):
    doc = _doc(plans.export_users_json(spark, odd_dir))
    users = m.orders_by_user(load_orders(spark, odd_dir)).collect()
    assert doc == {r.user_id: r.orders for r in users}


def test_products_export_round_trips(spark, odd_dir):
    doc = _doc(plans.export_products_json(spark, odd_dir))
    expected = {r.product: {"orders": r.orders, "revenue": r.revenue}
                for r in plans.product_metrics(spark, odd_dir).collect()}
    assert doc == expected


def test_throughput_export_holds_the_fifteen_latest_minutes(spark, small_dir):
    doc = _doc(plans.export_throughput_json(spark, small_dir))
    minutes = m.throughput_per_minute(load_orders(spark, small_dir))
    latest = minutes.orderBy(minutes.minute_start.desc()).limit(15)
    expected = {r.minute: r.orders for r in latest.select(
        minute_label("minute_start").alias("minute"), "orders").collect()}
    assert doc == expected


def test_summary_export_matches_summary(spark, small_dir):
    doc = _doc(plans.export_summary_json(spark, small_dir))
    summary = plans.metrics_summary(spark, small_dir).first()
    assert doc["total_orders"] == summary.total_orders
    assert doc["total_revenue"] == summary.total_revenue
    assert doc["avg_order_value"] == summary.avg_order_value
    assert doc["timestamp"].startswith(summary.as_of.strftime("%Y-%m-%dT%H:%M:%S"))
