"""Feed-driven streaming jobs: ingest, order totals, live metrics, dead-letter alerts.

Each job function starts its streaming queries and returns them; the caller
chooses the trigger (``{"availableNow": True}`` to drain a landed feed and stop,
``{"processingTime": "20 seconds"}`` to run continuously).  All state lives in
``out_dir``: outputs, stores and one checkpoint folder per query.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators import metrics as m
from ordertide.operators.retry import MANUAL_ACTION
from ordertide.sources.decode import accepted, parse_orders, reject_candidates, rejected
from ordertide.sources.topics import stream_topic, topic_messages
from ordertide.streaming.order_batches import OrderTotals
from ordertide.streaming.store import DRAIN, KeyedStore

# How late a message may arrive.  None accepts any, so a backfill or a partition
# that lags behind loses nothing; the positions seen stay in the state store.
DEFAULT_LATENESS = None


def deliveries_once(messages: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Keep each position once.

    By default every position is remembered, whatever its age.  With a
    ``lateness`` the state of older positions expires, and so messages that
    arrive later than that after the newest one are dropped: only for topics
    whose lateness is known to be bounded.
    """
    if lateness:
        messages = messages.withWatermark("event_ts", lateness)
    return messages.dropDuplicates(["kafka_partition", "kafka_offset", "event_ts"])


def parsed_feed(spark: SparkSession, folder: str, file_glob: str | None,
                lateness: str | None = DEFAULT_LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic as a stream of parsed messages, one per position.

    Parsing comes before the de-duplication so that the accept and reject
    filters, applied after it, cannot be pushed below the parse and repeat it.
    De-duplication state holds only the position keys.
    """
    raw = stream_topic(spark, folder, file_glob, max_files_per_trigger)
    return deliveries_once(parse_orders(topic_messages(raw)), lateness)


def rejected_feed(spark: SparkSession, folder: str, file_glob: str | None,
                  lateness: str | None = DEFAULT_LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic's undecodable messages, one per position, with payload and reason.

    The payload is dropped from accepted messages before the de-duplicating
    shuffle, so only rejected payloads move.
    """
    raw = stream_topic(spark, folder, file_glob, max_files_per_trigger)
    return rejected(deliveries_once(reject_candidates(parse_orders(topic_messages(raw))), lateness))


def _path(out_dir: str, *parts: str) -> str:
    return posixpath.join(out_dir.rstrip("/"), *parts)


def _to_parquet(df: DataFrame, out_dir: str, name: str, trigger: dict) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", _path(out_dir, name))
            .option("checkpointLocation", _path(out_dir, "_checkpoints", name))
            .trigger(**trigger).start())


def ingest_orders_job(spark: SparkSession, folder: str, out_dir: str, file_glob: str | None = None,
                      trigger: dict | None = None, lateness: str | None = DEFAULT_LATENESS) -> list[StreamingQuery]:
    """Land the orders topic as ``orders`` and ``rejects`` Parquet tables, exactly once."""
    trigger = trigger or DRAIN
    parsed = parsed_feed(spark, folder, file_glob, lateness)
    return [
        _to_parquet(accepted(parsed), out_dir, "orders", trigger),
        _to_parquet(rejected_feed(spark, folder, file_glob, lateness), out_dir, "rejects", trigger),
    ]


# ---------------------------------------------------------------- order totals

def order_totals_job(spark: SparkSession, folder: str, out_dir: str, file_glob: str | None = None,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-user order counts and all-time revenue kept durable and readable while running.

    One query keeps the totals, the rejects and the per-order log (see
    :class:`ordertide.streaming.order_batches.OrderTotals`).
    """
    return [OrderTotals(spark, out_dir).start(folder, file_glob, trigger)]


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals; the 'all' revenue row reads 0 before any order."""
    return OrderTotals(spark, out_dir).totals()


# ---------------------------------------------------------------- live metrics

METRICS_SCHEMA = T.StructType([
    T.StructField("grain", T.StringType()),
    T.StructField("group_key", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue_cents", T.LongType()),
])


def metrics_store(spark: SparkSession, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, _path(out_dir, "metrics"), ["grain", "group_key"], ["orders", "revenue_cents"],
                      METRICS_SCHEMA)


def read_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live metrics as of the last committed batch (collect_metrics rows)."""
    collected = m.with_global_row(spark, metrics_store(spark, out_dir).read())
    return m.metrics_rows(collected)


def materialize_metrics(spark: SparkSession, orders: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Run collect_metrics continuously, committing each micro-batch's changed keys to the keyed store."""
    store = metrics_store(spark, out_dir)
    return (m.collect_metrics(orders).writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: store.write_batch(changed, batch_id))
            .option("checkpointLocation", _path(out_dir, "_checkpoints", "metrics"))
            .trigger(**(trigger or DRAIN)).start())


def live_metrics_job(spark: SparkSession, folder: str, out_dir: str, file_glob: str | None = None,
                     trigger: dict | None = None, lateness: str | None = DEFAULT_LATENESS) -> list[StreamingQuery]:
    """Live global, user, product and minute metrics plus the rejects quarantine.

    ``ordertide.streaming.snapshots.LiveOutputs`` serves JSON, reports and dashboard data from them.
    """
    trigger = trigger or DRAIN
    metrics = materialize_metrics(spark, accepted(parsed_feed(spark, folder, file_glob, lateness)), out_dir,
                                  trigger)
    rejects = _to_parquet(rejected_feed(spark, folder, file_glob, lateness), out_dir, "rejects", trigger)
    return [metrics, rejects]


# ---------------------------------------------------------------- dead letters

def dlq_monitor_job(spark: SparkSession, folder: str, out_dir: str, file_glob: str | None = None,
                    trigger: dict | None = None, lateness: str | None = DEFAULT_LATENESS) -> list[StreamingQuery]:
    """Raise one alert per dead-lettered order into a durable ``alerts`` table."""
    trigger = trigger or DRAIN
    dead = accepted(parsed_feed(spark, folder, file_glob, lateness))
    alerts = dead.select(
        "kafka_partition", "kafka_offset", "order_id", "user_id", "product", "quantity",
        "error_message", "retry_count",
        F.current_timestamp().alias("alert_ts"), F.lit(MANUAL_ACTION).alias("action"))
    return [_to_parquet(alerts, out_dir, "alerts", trigger)]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for drained queries to stop; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
