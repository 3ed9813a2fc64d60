"""The live order log and the daily sales history, over a topic that lands in parts with copies and late rows."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from ordertide.operators import running
from ordertide.operators.metrics import with_revenue
from ordertide.plans.inputs import load_orders, load_rejects
from ordertide.schema import MESSAGE_SCHEMA
from ordertide.sources.topics import read_topic, table_path
from ordertide.streaming import jobs
from ordertide.streaming.order_batches import DailySales, OrderLog, OrderTotals
from tests.util import messages, order_json


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    """The feed in two parts; the second one repeats some messages of the first and holds rows of all days."""
    feed = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(small_dir, "order_feed"))
    again = feed.where(F.col("kafka_offset") % 11 == 0)
    return [feed.where(F.col("kafka_offset") % 3 > 0), feed.where(F.col("kafka_offset") % 3 == 0).union(again)]


def run(job, topic, parts):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(topic)
        job.start(topic).awaitTermination()


def expected_days(spark, small_dir):
    orders = with_revenue(load_orders(spark, small_dir))
    return {tuple(r) for r in orders.groupBy(F.to_date("event_ts"), "product").agg(
        F.count("*"), F.sum("quantity"), F.count_distinct("user_id"), F.sum("revenue_cents") / 100).collect()}


def test_daily_sales_are_corrected_by_late_orders(spark, small_dir, parts, tmp_path):
    sales = DailySales(spark, str(tmp_path / "sales"))
    assert sales.history().count() == 0
    run(sales, str(tmp_path / "topic"), parts)
    assert {tuple(r) for r in sales.history().collect()} == expected_days(spark, small_dir)
    rejects = sales.rejects()
    assert rejects.exceptAll(load_rejects(spark, small_dir)).isEmpty() and rejects.count() == load_rejects(spark, small_dir).count()


def test_order_log_carries_on_and_a_stopped_batch_is_taken_up(spark, small_dir, parts, tmp_path, monkeypatch):
    log, topic = OrderLog(spark, str(tmp_path / "log")), str(tmp_path / "topic")
    run(log, topic, parts[:1])
    written = OrderLog.update

    def stops(self, *args):
        written(self, *args)
        raise RuntimeError("worker stopped before the commit")

    monkeypatch.setattr(OrderLog, "update", stops)
    with pytest.raises(Exception, match="worker stopped"):
        run(log, topic, parts[1:])
    monkeypatch.setattr(OrderLog, "update", written)
    first = log.rows().collect()
    log.start(topic).awaitTermination()

    rows = sorted(log.rows().collect(), key=lambda r: r.order_no)
    orders = {(r.kafka_partition, r.kafka_offset): r for r in with_revenue(load_orders(spark, small_dir)).collect()}
    assert rows[:len(first)] == sorted(first, key=lambda r: r.order_no)  # written rows never change
    assert [r.order_no for r in rows] == list(range(1, len(orders) + 1))
    users, cents = {}, 0
    for row in rows:
        order = orders.pop((row.kafka_partition, row.kafka_offset))
        users[row.user_id] = users.get(row.user_id, 0) + 1
        cents += order.revenue_cents
        assert (row.user_id, row.user_order_no, row.cum_revenue) == (order.user_id, users[row.user_id], cents / 100)
        assert row.cum_avg == pytest.approx(cents / 100 / row.order_no)
    assert not orders


def test_whole_feed_in_one_file_equals_the_batch_values(spark, small_dir, tmp_path):
    log, topic = OrderLog(spark, str(tmp_path / "log")), tmp_path / "topic"
    topic.mkdir()
    shutil.copy(table_path(small_dir, "order_feed"), topic / "feed.parquet")
    log.start(str(topic)).awaitTermination()
    columns = ["kafka_partition", "kafka_offset", "order_no", "cum_revenue"]
    batch = running.running_totals_rows(load_orders(spark, small_dir)).select(columns)
    assert log.rows().select(columns).exceptAll(batch).isEmpty() and log.rows().count() == batch.count()


def test_order_totals_keep_counts_lines_and_rejects_in_one_pass(spark, tmp_path):
    topic, out, time = str(tmp_path / "topic"), str(tmp_path / "out"), "2026-03-02 00:00:00"
    rows = [(0, i, time, None, order_json(f"ORD-{i}", f"u{i % 2}", "P", 2, 1.25)) for i in range(3)] + [(0, 9, time, None, "{broken")]
    assert [tuple(r) for r in jobs.read_totals(spark, out).collect()] == [("total_revenue", "all", 0.0)]
    for part in (rows[:2], rows[1:]):  # one order is delivered twice
        messages(spark, part).coalesce(1).write.mode("append").parquet(topic)
        queries = jobs.order_totals_job(spark, topic, out)
        jobs.await_all(queries)
        assert len(queries) == 1 and not queries[0].lastProgress["stateOperators"]  # no state for each position or user
    totals = OrderTotals(spark, out)
    assert {tuple(r) for r in jobs.read_totals(spark, out).collect()} == {
        ("order_count_by_user", "u0", 2.0), ("order_count_by_user", "u1", 1.0), ("total_revenue", "all", 7.5)}
    assert sorted((r.order_no, r.user_order_no, r.line) for r in totals.lines().collect()) == [
        (1, 1, "ORD-0: 2 of P, revenue 2.50, order no. 1 of u0"), (2, 1, "ORD-1: 2 of P, revenue 2.50, order no. 1 of u1"),
        (3, 2, "ORD-2: 2 of P, revenue 2.50, order no. 2 of u0")]
    assert [r.reason for r in totals.rejects().collect()] == ["malformed JSON"]


def test_only_new_messages_are_decoded(spark, tmp_path, monkeypatch):
    """Copies of a message, in one batch or in two, are left out before the costly decoding."""
    from ordertide.streaming import order_batches as ob

    decoded = []
    original = ob.parse_orders

    def counted(rows):
        decoded.append(rows.count())
        return original(rows)

    monkeypatch.setattr(ob, "parse_orders", counted)
    rows = [(0, i, "2026-03-02 00:00:00", None, order_json(f"ORD-{i}", "u", "P", 1, 2.0)) for i in range(4)]
    intake = ob.TopicIntake(spark, str(tmp_path / "out"))
    for batch_id, batch in enumerate([rows[:3] + rows[:2], rows]):
        path = str(tmp_path / f"topic-{batch_id}")
        messages(spark, batch).write.parquet(path)
        intake.take_in(read_topic(spark, path), batch_id)
    assert decoded == [3, 1]
