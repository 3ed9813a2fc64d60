"""The continuous jobs run over the landed feeds until drained, returning their outputs.

Each run uses a fresh folder under the session's checkpoint root for its
tables, stores and query checkpoints; a long-running deployment would call the
job functions in :mod:`ordertide.streaming.jobs` with a processing-time trigger
and a fixed folder instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.metrics import metrics_rows
from ordertide.plans.inputs import DEAD_LETTER_FEED, ORDER_FEED, load_changelog
from ordertide.session import new_work_dir
from ordertide.sources.decode import accepted
from ordertide.streaming import jobs
from ordertide.streaming.changelog import ChangelogService, last_values
from ordertide.streaming.order_batches import DailySales, OrderLog
from ordertide.streaming.snapshots import LiveOutputs


def _glob(feed: str) -> str:
    return f"{feed}.parquet"


def ingest_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders topic landed as a typed orders table (rejects beside it)."""
    out = new_work_dir(spark, "ingest")
    jobs.await_all(jobs.ingest_orders_job(spark, tables_dir, out, _glob(ORDER_FEED)))
    return spark.read.parquet(posixpath.join(out, "orders"))


def order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user order counts and all-time revenue after consuming the orders topic."""
    out = new_work_dir(spark, "totals")
    jobs.await_all(jobs.order_totals_job(spark, tables_dir, out, _glob(ORDER_FEED)))
    return jobs.read_totals(spark, out)


def live_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live metrics after consuming the orders topic, from the version that all live outputs share."""
    out = new_work_dir(spark, "live-metrics")
    outputs = LiveOutputs(spark, out)
    jobs.await_all(jobs.live_metrics_job(spark, tables_dir, out, _glob(ORDER_FEED)))
    outputs.refresh()
    outputs.write_report()
    return metrics_rows(outputs.read("metrics"))


def materialize_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric store after the feed is consumed and the store compacted."""
    out = new_work_dir(spark, "metric-store")
    parsed = jobs.parsed_feed(spark, tables_dir, _glob(ORDER_FEED))
    query = jobs.materialize_metrics(spark, accepted(parsed), out)
    jobs.await_all([query])
    jobs.metrics_store(spark, out).compact()
    return jobs.read_metrics(spark, out)


def state_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value logged per shard and key by the services, restored from the changelog and fed the orders topic."""
    service = ChangelogService(spark, new_work_dir(spark, "state-changelog"))
    jobs.await_all([service.start(load_changelog(spark, tables_dir), tables_dir, _glob(ORDER_FEED))])
    return last_values(service.records())


def live_order_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order of the orders topic with the running count, revenue and average reached."""
    log = OrderLog(spark, new_work_dir(spark, "order-log"))
    jobs.await_all([log.start(tables_dir, _glob(ORDER_FEED))])
    return log.rows()


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, buyers and revenue per day and product, after consuming the orders topic."""
    sales = DailySales(spark, new_work_dir(spark, "daily-sales"))
    jobs.await_all([sales.start(tables_dir, _glob(ORDER_FEED))])
    return sales.history()


def dlq_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per dead-lettered order of the dead-letter topic."""
    out = new_work_dir(spark, "dlq-monitor")
    jobs.await_all(jobs.dlq_monitor_job(spark, tables_dir, out, _glob(DEAD_LETTER_FEED)))
    return spark.read.parquet(posixpath.join(out, "alerts"))


def _run_cycle(spark: SparkSession, tables_dir: str, feed: str, name: str):
    from ordertide.streaming.retry_cycle import RetryCycle, await_first_batch, drain, quarantine_job, report_job, retry_cycle_job

    out = new_work_dir(spark, name)
    cycle = RetryCycle(spark, out)
    query = retry_cycle_job(spark, tables_dir, out, _glob(feed))
    reports = report_job(cycle)
    try:
        # Both decode the whole topic.  Orders go first: the rejects are found while retries wait for their backoff.
        await_first_batch(query)
        quarantine = quarantine_job(spark, tables_dir, out, _glob(feed))
        try:
            drain(query, cycle)
            quarantine.awaitTermination()
        finally:
            quarantine.stop()
    finally:
        reports.stop()
    cycle.write_report()
    return cycle


def retry_dlq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempt of the live retry service over the orders topic, once drained."""
    from ordertide.operators.retry import attempt_rows

    return attempt_rows(_run_cycle(spark, tables_dir, ORDER_FEED, "retry-service").committed_attempts())


def retry_consumer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempt made for the pending retries left on the retry topic, once drained."""
    from ordertide.operators.retry import attempt_rows
    from ordertide.plans.inputs import RETRY_FEED

    return attempt_rows(_run_cycle(spark, tables_dir, RETRY_FEED, "retry-consumer").committed_attempts())


def release_due_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries of the orders topic held for their backoff and released to the next attempt."""
    return _run_cycle(spark, tables_dir, ORDER_FEED, "retry-gate").releases()
