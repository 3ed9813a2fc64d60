"""Services that start from restored state, stop, and are taken over by another worker."""

from __future__ import annotations

import json
import os
import time

import pytest
from ordertide.plans.inputs import load_orders
from ordertide.streaming import jobs
from ordertide.streaming.jobs import metrics_store
from ordertide.streaming.snapshots import LiveOutputs

SERVICES = ["orders-base", "orders-metrics"]


def test_live_outputs_come_from_one_version(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    outputs = LiveOutputs(spark, out)
    assert outputs.refresh() is None and not outputs.write_report()
    with pytest.raises(LookupError):
        outputs.read("dashboard")
    # Made-up metrics of two batches; the second one is committed between a refresh and a read.
    store = metrics_store(spark, out)
    schema = "grain string, group_key string, orders long, revenue_cents long"
    rows = [("global", None, 3, 600), ("user", "u\"1", 3, 600), ("product", "P", 1, 100), ("product", "Q", 2, 500), ("minute", "2026-03-02 00:00", 3, 600)]
    store.write_batch(spark.createDataFrame(rows, schema), 0)
    assert outputs.refresh() == 0 and outputs.write_report() and not outputs.write_report()
    store.write_batch(spark.createDataFrame([("global", None, 4, 700), ("user", "u2", 1, 100), ("product", "P", 2, 200)], schema), 1)

    def documents():
        return {n: json.loads(outputs.read(n).first().doc) for n in ("summary_json", "users_json", "products_json", "throughput_json")}

    seen = documents()
    assert seen["summary_json"]["total_orders"] == 3 and seen["users_json"] == {"u\"1": 3}
    assert seen["products_json"] == {"P": {"orders": 1, "revenue": 1.0}, "Q": {"orders": 2, "revenue": 5.0}}
    assert seen["throughput_json"] == {"2026-03-02 00:00": 3}
    report, cards = outputs.read("report").first(), {r.label: r.value for r in outputs.read("dashboard").where("panel = 'card'").collect()}
    assert (report.total_orders, report.total_revenue, report.top_products[0].product) == (3, 6.0, "Q")
    assert cards == {"total_orders": 3.0, "total_revenue": 6.0, "avg_order_value": 2.0, "products": 2.0}

    store.compact()
    assert outputs.refresh() == 1 and outputs.write_report()
    assert documents()["users_json"] == {"u\"1": 3, "u2": 1}
    assert outputs.read("report", version=0).first().total_orders == 3
    assert sorted(r.total_orders for r in spark.read.parquet(f"{out}/reports").collect()) == [3, 4]


def test_timers_refresh_outputs_while_the_job_runs(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    outputs = LiveOutputs(spark, out)
    timers = outputs.start("1 second", "1 second")
    try:
        jobs.await_all(jobs.live_metrics_job(spark, small_dir, out, "order_feed.parquet"))
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not os.path.isdir(f"{out}/reports"):
            time.sleep(0.5)
        assert all(t.exception() is None for t in timers)
    finally:
        for timer in timers:
            timer.stop()
    assert outputs.read("metrics").where("grain = 'global'").first().orders == load_orders(spark, small_dir).count()
