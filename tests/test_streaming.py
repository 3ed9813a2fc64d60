"""Streaming jobs against their batch counterparts: parity, restart and replayed batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordertide.operators import metrics as m
from ordertide.plans.inputs import load_orders, load_rejects
from ordertide.schema import MESSAGE_SCHEMA
from ordertide.sources.topics import table_path
from ordertide.streaming import jobs
from ordertide.streaming.store import KeyedStore
from tests.util import messages, order_json

PARTS = "part-*.parquet"


ARROW_SCHEMA = pa.schema([
    ("kafka_partition", pa.int32()),
    ("kafka_offset", pa.int64()),
    ("broker_ts", pa.timestamp("us", tz="UTC")),
    ("msg_key", pa.string()),
    ("payload", pa.string()),
])


def _write_part(pdf, folder: str, i: int) -> None:
    pdf = pdf.assign(broker_ts=pdf["broker_ts"].dt.tz_localize("UTC"))
    table = pa.Table.from_pandas(pdf, schema=ARROW_SCHEMA, preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def feed_parts(spark, small_dir):
    """The orders topic cut into three files in landing order, as a connector lands it.

    Late rows stay where they landed, so each file holds some rows older than
    rows of the file before; exact copies may fall into different files.
    """
    feed = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(small_dir, "order_feed")).toPandas()
    third = (len(feed) + 2) // 3
    return [feed.iloc[i * third:(i + 1) * third] for i in range(3)]


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def _as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_totals_survive_a_restart_and_match_batch(spark, small_dir, feed_parts):
    folder, out = _fresh("topic"), _fresh("totals")
    _write_part(feed_parts[0], folder, 0)
    _write_part(feed_parts[1], folder, 1)
    jobs.await_all(jobs.order_totals_job(spark, folder, out, PARTS))
    _write_part(feed_parts[2], folder, 2)
    jobs.await_all(jobs.order_totals_job(spark, folder, out, PARTS))

    got = _as_dict(jobs.read_totals(spark, out), ["state_table", "state_key"], "value")
    orders = load_orders(spark, small_dir)
    expected = {("order_count_by_user", r.user_id): float(r.orders)
                for r in m.orders_by_user(orders).collect()}
    expected[("total_revenue", "all")] = m.total_revenue(orders).first().revenue
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-6), key


def test_live_metrics_match_batch_collect_metrics(spark, small_dir, feed_parts):
    folder, out = _fresh("topic"), _fresh("metrics")
    for i, part in enumerate(feed_parts):
        _write_part(part, folder, i)
    jobs.await_all(jobs.live_metrics_job(spark, folder, out, PARTS))
    got = _as_dict(jobs.read_metrics(spark, out), ["grain", "group_key"], "orders")
    batch = m.metrics_rows(m.with_global_row(spark, m.collect_metrics(load_orders(spark, small_dir))))
    assert got == _as_dict(batch, ["grain", "group_key"], "orders")


def test_ingest_lands_each_position_once(spark, small_dir, feed_parts):
    folder, out = _fresh("topic"), _fresh("ingest")
    for i, part in enumerate(feed_parts):
        _write_part(part, folder, i)
    jobs.await_all(jobs.ingest_orders_job(spark, folder, out, PARTS))
    landed = spark.read.parquet(os.path.join(out, "orders"))
    batch = load_orders(spark, small_dir)
    cols = batch.columns
    assert landed.count() == batch.count()
    assert landed.select(*cols).exceptAll(batch).isEmpty()
    landed_rejects = spark.read.parquet(os.path.join(out, "rejects"))
    batch_rejects = load_rejects(spark, small_dir)
    assert landed_rejects.count() == batch_rejects.count()
    assert landed_rejects.select(*batch_rejects.columns).exceptAll(batch_rejects).isEmpty()


def test_store_skips_replayed_batch_and_compaction_keeps_reads(spark):
    store = KeyedStore(spark, _fresh("store"), ["k"], ["v"])
    schema = "k string, v bigint"
    store.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    store.write_batch(spark.createDataFrame([("a", 5)], schema), 1)
    # The same batch id again, as after a failure between write and commit of the sink.
    store.write_batch(spark.createDataFrame([("a", 99), ("c", 7)], schema), 1)
    assert _as_dict(store.read(), ["k"], "v") == {("a",): 5, ("b",): 2}
    store.compact()
    assert _as_dict(store.read(), ["k"], "v") == {("a",): 5, ("b",): 2}
    store.write_batch(spark.createDataFrame([("b", 3), ("c", 1)], schema), 2)
    assert _as_dict(store.read(), ["k"], "v") == {("a",): 5, ("b",): 3, ("c",): 1}


def test_live_retry_cycle_matches_batch_rounds(spark, small_dir):
    from ordertide.operators import retry as r
    from ordertide.streaming.retry_cycle import RetryCycle, drain, retry_cycle_job

    out = _fresh("retry-cycle")
    query = retry_cycle_job(spark, small_dir, out, "order_feed.parquet")
    cycle = RetryCycle(spark, out)
    drain(query, cycle)
    live = r.attempt_rows(cycle.committed_attempts())
    batch = r.attempt_rows(r.process_with_retries(spark, r.first_deliveries(load_orders(spark, small_dir))))
    assert live.count() == batch.count()
    assert live.exceptAll(batch).isEmpty()

    upto = cycle.compact()
    assert upto is not None and cycle.compact() == upto
    compacted = r.attempt_rows(cycle.committed_attempts())
    assert compacted.count() == batch.count()
    assert compacted.exceptAll(batch).isEmpty()


def test_held_retries_survive_a_stop_and_are_released_after_restart(spark, small_dir):
    import time

    from ordertide.operators import retry as r
    from ordertide.streaming.retry_cycle import RetryCycle, drain, retry_cycle_job

    out = _fresh("retry-restart")
    cycle = RetryCycle(spark, out)
    query = retry_cycle_job(spark, small_dir, out, "order_feed.parquet")
    deadline = time.monotonic() + 300
    while cycle.pending_retries() == 0 and time.monotonic() < deadline:
        time.sleep(0.5)
    assert cycle.pending_retries() > 0
    query.stop()

    # Compacting every second batch mixes segments with later batch folders.
    drain(retry_cycle_job(spark, small_dir, out, "order_feed.parquet", compact_every=2), cycle)
    assert cycle.segments()

    live = r.attempt_rows(cycle.committed_attempts())
    batch = r.attempt_rows(r.process_with_retries(spark, r.first_deliveries(load_orders(spark, small_dir))))
    assert live.count() == batch.count()
    assert live.exceptAll(batch).isEmpty()
    releases = cycle.releases()
    assert releases.filter("released_ts < due_ts").isEmpty()
    assert releases.count() == batch.filter("route = 'retry'").count()


def test_store_compacts_on_its_cadence_without_changing_reads(spark):
    store = KeyedStore(spark, _fresh("store-cadence"), ["k"], ["v"], compact_every=2)
    schema = "k string, v bigint"
    expected = {}
    for batch_id in range(6):
        rows = [(f"k{batch_id % 3}", batch_id), ("shared", 10 * batch_id)]
        store.write_batch(spark.createDataFrame(rows, schema), batch_id)
        expected.update({(k,): v for k, v in rows})
        assert _as_dict(store.read(), ["k"], "v") == expected
    bases = store.commits().filter("kind = 'base'").select("batch_id").collect()
    assert sorted(r.batch_id for r in bases) == [2, 4]


def test_topic_in_several_files_with_an_old_one_arriving_late(spark, tmp_path):
    """A table that is a folder is read, and a backfill older than a week loses nothing."""
    table, out = str(tmp_path / "orders.parquet"), str(tmp_path / "out")
    payload = order_json("ORD-1", "u", "P", 1, 2.0)
    for days in (["2026-03-31", "2026-03-30"], ["2026-03-02", "2026-03-31"]):
        for day in days:
            rows = [(int(day[-2:]), i, f"{day} 00:00:0{i}", None, payload) for i in range(3)]
            messages(spark, rows).coalesce(1).write.mode("append").parquet(table)
        jobs.await_all(jobs.ingest_orders_job(spark, str(tmp_path), out, "orders.parquet"))
    assert spark.read.parquet(f"{out}/orders").count() == 9


def test_replayed_batch_keeps_recorded_outcomes(spark, tmp_path):
    """The service stops after an attempt and before its commit; the handler would now answer differently."""
    from ordertide.streaming import retry_cycle as rc
    from ordertide.operators.handlers import ExpressionHandler

    from pyspark.sql import functions as F

    rows = [(0, i, "2026-03-02 00:00:00", None, order_json(f"ORD-{i}", "u", "P", 1, 2.0)) for i in range(4)]
    rows.append((0, 9, "2026-03-02 00:00:00", None, "{broken"))
    messages(spark, rows).coalesce(1).write.parquet(str(tmp_path / "orders.parquet"))
    out = str(tmp_path / "out")
    cycle = rc.RetryCycle(spark, out)

    class Stops(rc.RetryCycle):
        def commit(self, batch_id, attempts):
            if not attempts.isEmpty():
                raise RuntimeError("worker stopped before the commit")
            super().commit(batch_id, attempts)

    original = rc.RetryCycle
    rc.RetryCycle = Stops
    try:
        one_down = ExpressionHandler(lambda: F.when(F.col("order_id") == "ORD-0", F.lit("down")))
        with pytest.raises(Exception, match="worker stopped"):
            rc.retry_cycle_job(spark, str(tmp_path), out, "orders.parquet", handler=one_down).awaitTermination(120)
    finally:
        rc.RetryCycle = original
    assert cycle.counters().first().total == 0 and not cycle.write_report() and cycle.latest_report().count() == 0

    # Now every first attempt would fail, and later ones succeed.
    other = ExpressionHandler(lambda: F.when(F.col("attempt") == 1, F.lit("changed")))
    rc.drain(rc.retry_cycle_job(spark, str(tmp_path), out, "orders.parquet", handler=other), cycle)
    attempts = {(r.kafka_offset, r.attempt): r.route for r in cycle.committed_attempts().collect()}
    assert attempts == {(0, 1): "retry", (0, 2): "success", (1, 1): "success", (2, 1): "success", (3, 1): "success"}
    assert tuple(cycle.counters().first()) == (4, 4, 1, 0)
    assert cycle.write_report() and not cycle.write_report()  # idle: nothing new to report
    assert tuple(cycle.latest_report().first()) == (4, 4, 1, 0, 100.0)

    rc.quarantine_job(spark, str(tmp_path), out, "orders.parquet").awaitTermination()
    assert [(r.kafka_offset, r.reason) for r in cycle.rejects().collect()] == [(9, "malformed JSON")]


def test_batch_replayed_after_its_commit(spark, small_dir, tmp_path):
    """The stores hold a batch that the query's own checkpoint does not know as done yet."""
    out = str(tmp_path / "out")
    jobs.await_all(jobs.live_metrics_job(spark, small_dir, out, "order_feed.parquet"))
    before = _as_dict(jobs.read_metrics(spark, out), ["grain", "group_key"], "orders")
    last = max(int(name) for name in os.listdir(f"{out}/_checkpoints/metrics/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{out}/_checkpoints/metrics/commits/{name}"):
            os.remove(f"{out}/_checkpoints/metrics/commits/{name}")
    jobs.await_all(jobs.live_metrics_job(spark, small_dir, out, "order_feed.parquet"))
    assert _as_dict(jobs.read_metrics(spark, out), ["grain", "group_key"], "orders") == before


def test_waiting_retries_keep_no_state_and_zero_delays_are_released_once(spark, tmp_path):
    """Retry counts below zero give a delay of 0 s: such retries fall due at the very time of their attempt."""
    from pyspark.sql import functions as F

    from ordertide.operators.handlers import ExpressionHandler
    from ordertide.streaming.retry_cycle import RetryCycle, drain, retry_cycle_job

    rows = [(0, i, "2026-03-02 00:00:00", None, order_json(f"ORD-{i}", "u", "P", 1, 2.0, retry_count=-5 * i)) for i in range(3)]
    messages(spark, rows + rows[:1]).coalesce(1).write.parquet(str(tmp_path / "orders.parquet"))
    out = str(tmp_path / "out")
    cycle = RetryCycle(spark, out)
    once = ExpressionHandler(lambda: F.when(F.col("attempt") == 1, F.lit("busy")))
    drain(retry_cycle_job(spark, str(tmp_path), out, "orders.parquet", handler=once), cycle)
    attempts = sorted((r.kafka_offset, r.attempt, r.route, r.delay_s) for r in cycle.committed_attempts().collect())
    assert attempts == [(0, 1, "retry", 2), (0, 2, "success", None), (1, 1, "retry", 0), (1, 2, "success", None),
                        (2, 1, "retry", 0), (2, 2, "success", None)]
    assert cycle.releases().where("released_ts >= due_ts").count() == 3
    assert not os.path.exists(f"{out}/_checkpoints/cycle/state")  # a store of waiting orders would grow with them


def test_orders_are_attempted_before_rejects_are_looked_for(spark, small_dir, monkeypatch):
    """Finding rejects decodes the whole topic again, which must not hold up the orders."""
    from ordertide.plans import streams
    from ordertide.streaming import retry_cycle as rc

    attempted = []
    original = rc.quarantine_job

    def observed(spark, folder, out_dir, *args):
        attempted.append(rc.RetryCycle(spark, out_dir).counters().first().total)
        return original(spark, folder, out_dir, *args)

    monkeypatch.setattr(rc, "quarantine_job", observed)
    cycle = streams._run_cycle(spark, small_dir, "order_feed", "retry-order")
    assert attempted == [load_orders(spark, small_dir).count()]
    assert cycle.rejects().count() == load_rejects(spark, small_dir).count()
