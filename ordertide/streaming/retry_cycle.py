"""The retry cycle as one streaming query linked to itself through the retry topic.

::

    order topic ──► first deliveries ─┐
                                      ├─► handler ─► attempts (stored per batch) ─┬─► retry topic ──┐
    retry topic ──► retries now due ──┘                                          ├─► dead-letter topic + alerts
          ▲                                                                      └─► counters / reports
          └──────────────────────────────────────────────────────────────────────────────────────┘

A Spark plan has no cycles, so the loop passes through storage.  All attempts of a
micro-batch share one time, so its retries with the same delay fall due together: the
retry topic keeps them in one folder.  A later micro-batch reads the folders that
have fallen due since the last one.  Waiting retries thus cost nothing, never delay other
orders and survive a restart.  A tick every second starts a micro-batch also when no
orders arrive.  Every micro-batch writes its attempts before branching, so the retry
topic, dead letters, alerts and counters all derive from the same stored rows.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.operators import retry as r
from ordertide.operators.handlers import ExpressionHandler, PythonHandler
from ordertide.schema import BACKOFF_BASE, MAX_RETRIES, ORDER_FIELDS, POSITION
from ordertide.sources.decode import accepted, parse_orders, reject_candidates, rejected
from ordertide.sources.publish import order_payload
from ordertide.sources.topics import distinct_positions, stream_topic, topic_messages
from ordertide.streaming.order_batches import TopicIntake
from ordertide.streaming.store import DRAIN, KeyedStore, is_missing

RETRY_TOPIC_SCHEMA = (
    "kafka_partition int, kafka_offset long, event_ts timestamp, attempt long, order_id string, user_id string, product string, "
    "quantity long, price double, retry_count long, error_message string, due_ts timestamp, msg_key string, payload string")

COUNTERS = ["total", "success", "retry_sent", "dlq"]
# ``clock_us`` is the time of the batch's attempts, ``delays`` the different delays of its retries in seconds.
COMMIT_SCHEMA = "batch_id long, clock_us long, delays array<long>, " + ", ".join(f"{name} long" for name in COUNTERS)


def _first_deliveries(orders: DataFrame) -> DataFrame:
    return orders.select(
        "kafka_partition", "kafka_offset", "event_ts", F.lit(1).cast("bigint").alias("attempt"),
        *ORDER_FIELDS,
        F.lit(None).cast("timestamp").alias("held_due_ts"), F.lit(None).cast("timestamp").alias("released_ts"))


class RetryCycle(TopicIntake):
    """Folders of one retry-cycle deployment and the readers of its tables."""

    def _read(self, name: str, schema: str | None = None) -> DataFrame | None:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def _commits(self) -> DataFrame:
        """One row per committed micro-batch: its id and what its attempts add to the counters."""
        commits = self._read("commits", COMMIT_SCHEMA)
        return self.spark.createDataFrame([], COMMIT_SCHEMA) if commits is None else commits.dropDuplicates(["batch_id"])

    def committed_batches(self) -> list[int]:
        """Ids of the micro-batches whose outputs are complete (a few per minute of running)."""
        return sorted(row.batch_id for row in self._commits().select("batch_id").collect())

    def is_committed(self, batch_id: int) -> bool:
        return not self._commits().filter(F.col("batch_id") == batch_id).isEmpty()

    def release_due_retries(self, clock_us: int) -> DataFrame | None:
        """Retries that fell due before the given time and after the last micro-batch, as deliveries; none if there are none.

        A retry's due time is its batch's time plus its delay, so the small records of
        the batches tell which folders to open.
        """
        last = self._last_clock_us()
        if last is None:
            return None
        due_us = F.col("clock_us") + F.col("delay_s") * 1_000_000
        due = self._commits().select("batch_id", F.explode("delays").alias("delay_s"), "clock_us").where((due_us >= last) & (due_us < clock_us)).collect()
        if not due:
            return None
        folders = [self.path("retry_topic", f"batch_id={row.batch_id}", f"delay_s={row.delay_s}") for row in due]
        return self.spark.read.schema(RETRY_TOPIC_SCHEMA).parquet(*folders).select(
            "kafka_partition", "kafka_offset", "event_ts", (F.col("attempt") + 1).alias("attempt"), *ORDER_FIELDS,
            F.col("due_ts").alias("held_due_ts"), F.timestamp_micros(F.lit(clock_us)).alias("released_ts"))

    def _last_clock_us(self) -> int | None:
        """The time of the last committed micro-batch."""
        commits = self._read("commits", COMMIT_SCHEMA)
        return None if commits is None else commits.agg(F.max("clock_us")).first()[0]

    def now_us(self) -> int:
        """The present time, never earlier than that of a committed micro-batch."""
        return max(time.time_ns() // 1000, self._last_clock_us() or 0)

    def attempts_of(self, batch_id: int, attempt: Callable[[], DataFrame | None]) -> DataFrame | None:
        """The attempts of a micro-batch: those recorded for it, or else those that ``attempt`` makes now, if any.

        Attempts are recorded before anything is sent on.  If the service stops between
        the two, the replayed batch sends on the recorded outcomes and does not call
        the handler again, whose answer may have changed.
        """
        path = self.path("attempts", f"batch_id={batch_id}")
        recorded = self._read("attempt_ledger", "batch_id long")
        if recorded is None or recorded.filter(F.col("batch_id") == batch_id).isEmpty():
            attempts = attempt()
            if attempts is None:
                return None
            attempts.write.mode("overwrite").parquet(path)
            self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.path("attempt_ledger"))
        return self.spark.read.parquet(path)

    def commit(self, batch_id: int, attempts: DataFrame) -> None:
        """Complete a micro-batch: count its attempts and record when its retries fall due."""
        times = attempts.agg(F.max(F.unix_micros("attempt_ts")).alias("clock_us"), F.collect_set("delay_s").alias("delays"))
        counted = r.dlq_stats(attempts).crossJoin(times).select(
            F.lit(batch_id).cast("long").alias("batch_id"), "clock_us", "delays", *COUNTERS)
        counted.coalesce(1).write.mode("append").parquet(self.path("commits"))

    def counters(self) -> DataFrame:
        """The four outcome counters so far: one row, zeros at first.

        Adds up one small row per committed micro-batch; attempts are not read.
        """
        return self._commits().agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])

    def write_report(self) -> bool:
        """Append a report of the counters, unless nothing was committed since the last one."""
        batches = self.committed_batches()
        upto = batches[-1] if batches else -1
        reports = self._read("reports")
        if upto < 0 or (reports is not None and not reports.filter(F.col("upto") >= upto).isEmpty()):
            return False
        (r.dlq_report(self.counters()).withColumns({"upto": F.lit(upto).cast("long"), "report_ts": F.current_timestamp()})
         .write.mode("append").parquet(self.path("reports")))
        return True

    def latest_report(self) -> DataFrame:
        """The counters and success rate as last reported; no row before the first report."""
        reports = self._read("reports")
        if reports is None:
            return r.dlq_report(self.counters()).where("false")
        return reports.orderBy(F.col("upto").desc(), F.col("report_ts").desc()).limit(1).drop("upto", "report_ts")

    def segments(self) -> list[int]:
        """Batch ids up to which attempts have been compacted, one per recorded segment."""
        recorded = self._read("attempt_segments", "upto long")
        if recorded is None:
            return []
        return sorted(row.upto for row in recorded.select("upto").distinct().collect())

    def _loose_batches(self) -> list[int]:
        """Committed batches that no segment holds yet."""
        last = max(self.segments(), default=-1)
        return [b for b in self.committed_batches() if b > last]

    def committed_attempts(self) -> DataFrame | None:
        """Attempts of committed micro-batches: compacted segments plus later batches.

        Committed batch folders are opened by path, so a batch being written, or
        rewritten after a failure, is never listed by a reader.
        """
        segments, batches = self.segments(), self._loose_batches()
        parts = [self.spark.read.parquet(*[self.path("attempts_compacted", f"upto={u}") for u in segments])] \
            if segments else []
        if batches:
            paths = [self.path("attempts", f"batch_id={b}") for b in batches]
            parts.append(self.spark.read.option("basePath", self.path("attempts")).parquet(*paths)
                         .drop("batch_id"))
        if not parts:
            return None
        attempts = parts[0]
        for part in parts[1:]:
            attempts = attempts.unionByName(part)
        return attempts

    def compact(self) -> int | None:
        """Fold the committed batches since the last compaction into one segment.

        A long-running cycle writes one small folder per micro-batch; a segment
        holds the attempts of every batch after the previous segment, so each
        compaction writes only new attempts.  The segment is written before it
        is recorded, and readers use recorded segments only, so a failure in
        between leaves reads as they were.
        """
        batches = self._loose_batches()
        if not batches:
            return max(self.segments(), default=None)
        upto = batches[-1]
        paths = [self.path("attempts", f"batch_id={b}") for b in batches]
        fresh = self.spark.read.option("basePath", self.path("attempts")).parquet(*paths).drop("batch_id")
        fresh.write.mode("overwrite").parquet(self.path("attempts_compacted", f"upto={upto}"))
        self.spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(
            self.path("attempt_segments"))
        return upto

    def releases(self) -> DataFrame | None:
        """Retries handed from the gate to their next attempt (release_due_retries rows)."""
        attempts = self.committed_attempts()
        if attempts is None:
            return None
        return attempts.filter(F.col("released_ts").isNotNull()).select(
            "kafka_partition", "kafka_offset", (F.col("attempt") - 1).alias("attempt"), "order_id",
            F.col("retry_before").alias("retry_count"), F.col("held_due_ts").alias("due_ts"), "released_ts")

    def pending_retries(self) -> int:
        """Retries sent but not yet attempted again: orders that neither succeeded nor were given up."""
        counts = self.counters().first()
        return counts["total"] - counts["success"] - counts["dlq"]

    def compact_every(self, batches: int) -> None:
        """Compact once that many micro-batches were committed since the last time."""
        if len(self._loose_batches()) >= batches:
            self.compact()

    def rejects(self) -> DataFrame:
        """Messages of the topic that could not be decoded, each once, with the reason."""
        return _rejects_store(self.spark, self.out_dir).read()


def _ticking(messages: DataFrame) -> DataFrame:
    """The topic's messages with ``tick`` false, and one row each second with ``tick`` true."""
    ticks = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    empty = [F.lit(None).cast(field.dataType).alias(field.name) for field in messages.schema.fields]
    return messages.withColumn("tick", F.lit(False)).unionByName(ticks.select(*empty, F.lit(True).alias("tick")))


def retry_cycle_job(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    file_glob: str | None = None,
    handler: ExpressionHandler | PythonHandler | None = None,
    max_retries: int = MAX_RETRIES,
    base: int = BACKOFF_BASE,
    every: str = "1 second",
    compact_every: int = 600,
) -> StreamingQuery:
    """Start the retry service over a landed topic; returns the running query.

    Every ``compact_every`` micro-batches that made attempts, these are folded into a
    segment (see :meth:`RetryCycle.compact`).
    """
    cycle = RetryCycle(spark, out_dir)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after its commit was written has all outputs already.
        if cycle.is_committed(batch_id):
            return

        def attempt() -> DataFrame | None:
            clock_us = cycle.now_us()
            deliveries = cycle.release_due_retries(clock_us)
            messages = batch.where("not tick").drop("tick")
            if not messages.isEmpty():
                first = _first_deliveries(accepted(cycle.take_in(messages, batch_id)))
                deliveries = first if deliveries is None else first.unionByName(deliveries)
            if deliveries is None:
                return None
            timed = deliveries.withColumns({"attempt_ts": F.timestamp_micros(F.lit(clock_us)), "retry_before": F.col("retry_count")})
            return r.attempt_once(timed, handler, max_retries, base).select(
                *r.ATTEMPT_STORE_COLUMNS, "retry_before", "held_due_ts", "released_ts")

        stored = cycle.attempts_of(batch_id, attempt)
        if stored is None:
            return
        to_retry = stored.filter(F.col("route") == "retry").select(
            "kafka_partition", "kafka_offset", "event_ts", "attempt", *ORDER_FIELDS, "delay_s", "due_ts",
            F.lit(None).cast("string").alias("msg_key"), order_payload().alias("payload"))
        to_retry.write.mode("overwrite").partitionBy("delay_s").parquet(cycle.path("retry_topic", f"batch_id={batch_id}"))
        dead = r.dead_letters(stored)
        dead.select("kafka_partition", "kafka_offset", "attempt", F.lit(None).cast("string").alias("msg_key"),
                    order_payload().alias("payload")).write.mode("overwrite").parquet(
            cycle.path("dlq_topic", f"batch_id={batch_id}"))
        r.dlq_alerts(dead).write.mode("overwrite").parquet(cycle.path("alerts", f"batch_id={batch_id}"))
        cycle.commit(batch_id, stored)
        if compact_every:
            cycle.compact_every(compact_every)

    return (_ticking(stream_topic(spark, folder, file_glob)).writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", cycle.path("_checkpoints", "cycle"))
            .trigger(processingTime=every).start())


def _rejects_store(spark: SparkSession, out_dir: str) -> KeyedStore:
    return KeyedStore(spark, f"{out_dir.rstrip('/')}/rejects", POSITION, ["event_ts", "payload", "reason"],
                      "kafka_partition int, kafka_offset long, event_ts timestamp, payload string, reason string")


def quarantine_job(
    spark: SparkSession, folder: str, out_dir: str, file_glob: str | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep messages that the retry service cannot decode in its ``rejects`` table, each once, with the reason.

    The table is keyed by position, so a message delivered again changes nothing
    and no other positions need to be remembered.
    """
    store = _rejects_store(spark, out_dir)

    def keep(batch: DataFrame, batch_id: int) -> None:
        # Spread over all tasks before decoding, as a topic may be one large file; copies then are in the same task.
        spread = topic_messages(batch).drop("msg_key").repartition(*POSITION)
        store.write_batch(rejected(distinct_positions(reject_candidates(parse_orders(spread)))), batch_id)

    return (stream_topic(spark, folder, file_glob).writeStream.foreachBatch(keep)
            .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/rejects").trigger(**(trigger or DRAIN)).start())


def report_job(cycle: RetryCycle, every: str = "30 seconds") -> StreamingQuery:
    """Report the counters and the success rate on a fixed cadence; an idle service gives no new report."""
    ticks = cycle.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(lambda _, batch_id: cycle.write_report() and None)
            .option("checkpointLocation", cycle.path("_checkpoints", "reports"))
            .trigger(processingTime=every).start())


def _consumed(query: StreamingQuery) -> bool:
    """Whether the last micro-batch found nothing new in the topic; ticks do not count."""
    progress = query.lastProgress
    return progress is not None and all(
        source["startOffset"] == source["endOffset"] for source in progress["sources"] if not source["description"].startswith("RateStream"))


def await_first_batch(query: StreamingQuery) -> None:
    """Wait until the first micro-batch, with all messages landed by then, is complete or the query has ended."""
    while query.isActive and query.lastProgress is None:
        time.sleep(0.2)


def drain(query: StreamingQuery, cycle: RetryCycle, timeout_s: float | None = None, settle_s: float = 3.0) -> None:
    """Wait until the feed is consumed and no retry is pending, then stop the query.

    With a ``timeout_s``, raises ``TimeoutError`` if that takes longer.
    """
    deadline = time.monotonic() + (math.inf if timeout_s is None else timeout_s)
    quiet_since = None
    try:
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise query.exception()
            if _consumed(query) and cycle.pending_retries() == 0:
                quiet_since = quiet_since or time.monotonic()
                if time.monotonic() - quiet_since >= settle_s:
                    return
            else:
                quiet_since = None
            time.sleep(1.0)
        raise TimeoutError("retry cycle did not drain in time")
    finally:
        query.stop()
