"""The totals and metrics services, run from restored state and logging every changed value.

State is sharded by input partition.  A service starts from the entries that its changelog
holds for each shard, counts orders on top of them, and appends the new value of every key
that changed to the changelog.  The log also says which input positions are counted, so
another worker can take over with the changelog alone: it restores all tables and skips the
orders that are in them, while a restart of the same worker resumes from its checkpoint.

One streaming aggregation keeps the state.  Restored entries enter it as rows of its first
micro-batch, so no order is counted on a shard before its entries are there, and a
micro-batch touches only the keys that it changes.  Sums are merged within each
task before they are shuffled, which spreads a shard or user that holds most orders.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.money import amount_from_cents
from ordertide.functions.timekeys import clock_minute_label
from ordertide.operators.metrics import with_revenue
from ordertide.operators.state import latest_records, shard_entries
from ordertide.schema import CHANGELOG_SCHEMA
from ordertide.sources.decode import accepted
from ordertide.streaming.jobs import DEFAULT_LATENESS, DRAIN, parsed_feed
from ordertide.streaming.store import is_missing, pass_over

# What one counted group of orders updates: changelog topic, fixed key (or the group's own) and measure.
TABLES = {
    "base_user": [("orders-base-order_count_by_user-changelog", None, "count")],
    "base_total": [("orders-base-total_revenue-changelog", "all", "amount")],
    "user": [("orders-metrics-m_by_user-changelog", None, "count")],
    "product": [("orders-metrics-m_prod_cnt-changelog", None, "count"), ("orders-metrics-m_by_prod-changelog", None, "amount")],
    "minute": [("orders-metrics-m_thru-changelog", None, "count")],
    "global": [
        ("orders-metrics-m_global-changelog", "total_orders", "count"),
        ("orders-metrics-m_global-changelog", "total_revenue", "amount"),
        ("orders-metrics-m_global-changelog", "avg_order_value", "average"),
    ],
    "positions": [("orders-input-positions-changelog", None, "count")],
}
POSITIONS_TOPIC = TABLES["positions"][0][0]
# Positions that one record of the positions table covers, a binary digit each: exact as a JSON number.
WORD = 50
# Rows of one topic and shard are numbered in this many parts, so that a large shard takes several tasks.
OFFSET_PARTS = 64

_ENTRY = "group string, kafka_partition int, key string, count double, amount double"
_COMMIT = "batch_id long, next_offset long"


def _restored(entries: DataFrame) -> DataFrame:
    """Entries of the changelog as starting values of the groups that they belong to."""
    choices = []
    for group, tables in TABLES.items():
        for topic, fixed, measure in tables:
            if measure == "average":  # follows from the other two
                continue
            mine = F.col("topic") == topic if fixed is None else (F.col("topic") == topic) & (F.col("state_key") == fixed)
            value = {m: F.col("value") if m == measure else F.lit(0.0) for m in ("count", "amount")}
            choices.append(F.when(mine, F.struct(
                F.lit(group).alias("group"), "kafka_partition", (F.col("state_key") if fixed is None else F.lit("")).alias("key"),
                value["count"].alias("count"), value["amount"].alias("amount"))))
    return entries.select(F.coalesce(*choices).alias("e")).where("e is not null").select("e.*")


def _counted(orders: DataFrame) -> DataFrame:
    """One row for each order and group that it counts in."""
    def group(name: str, key: Column, count: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("group"), key.alias("key"), (F.lit(1).cast("long") if count is None else count).alias("n"))

    offset = F.col("kafka_offset")
    word = (offset - F.pmod(offset, F.lit(WORD))) / WORD
    digit = F.expr(f"shiftleft(1L, cast(pmod(kafka_offset, {WORD}) as int))")
    groups = F.array(
        group("base_user", F.col("user_id")), group("base_total", F.lit("")), group("user", F.col("user_id")),
        group("product", F.col("product")), group("minute", clock_minute_label("event_ts")), group("global", F.lit("")),
        group("positions", word.cast("long").cast("string"), digit))
    return with_revenue(orders).select("kafka_partition", "revenue_cents", F.explode(groups).alias("g")).select(
        "g.group", "kafka_partition", "g.key", "g.n", "revenue_cents")


def _json_text(text: Column) -> Column:
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _records(changed: DataFrame, start: int) -> DataFrame:
    """Changelog records of the groups that changed, with offsets from ``start`` on."""
    count, amount = F.col("count") + F.col("n"), F.col("amount") + amount_from_cents("cents")
    values = {"count": count, "amount": amount, "average": F.when(count > 0, amount / count).otherwise(0.0)}
    updates = F.coalesce(*[
        F.when(F.col("group") == group, F.array(*[
            F.struct(F.lit(topic).alias("topic"), (F.col("key") if fixed is None else F.lit(fixed)).alias("key"), values[measure].alias("value"))
            for topic, fixed, measure in tables]))
        for group, tables in TABLES.items()])
    rows = changed.select("kafka_partition", F.explode(updates).alias("u")).select("kafka_partition", "u.*")
    part = F.pmod(F.xxhash64("key"), F.lit(OFFSET_PARTS))
    number = F.row_number().over(Window.partitionBy("topic", "kafka_partition", "part").orderBy("key"))
    return rows.withColumn("part", part).select(
        "topic", "kafka_partition", (F.lit(start) + (number - 1) * OFFSET_PARTS + F.col("part")).alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), _json_text(F.col("key")).alias("state_key"), F.col("value").cast("string").alias("state_value"))


class ChangelogService:
    """One worker's folder: restored entries, the records it appended, and its checkpoint."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.out_dir, *parts)

    def _commits(self) -> dict[int, int]:
        """The next free offset after each committed micro-batch; -1 stands for the restore."""
        try:
            rows = self.spark.read.schema(_COMMIT).parquet(self._path("commits")).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return {}
        return {row.batch_id: row.next_offset for row in rows}

    def _commit(self, batch_id: int, next_offset: int) -> None:
        row = self.spark.createDataFrame([(batch_id, next_offset)], _COMMIT)
        row.coalesce(1).write.mode("append").parquet(self._path("commits"))

    def restore(self, changelog: DataFrame) -> None:
        """Store the starting values of all shards, once; a restarted worker keeps its first ones."""
        if self._commits():
            return
        entries = shard_entries(changelog).withColumn("topic", F.concat_ws("-", "service", "state_table", F.lit("changelog")))
        _restored(entries).write.mode("overwrite").parquet(self._path("restored"))
        last = changelog.agg(F.max("kafka_offset")).first()[0]
        self._commit(-1, 0 if last is None else last + 1)

    def _not_counted(self, orders: DataFrame) -> DataFrame:
        """Orders whose position the restored state does not hold yet."""
        counted = self.spark.read.schema(_ENTRY).parquet(self._path("restored")).where("group = 'positions'").select(
            F.col("kafka_partition").alias("_shard"), F.col("key").cast("long").alias("_word"), F.col("count").cast("long").alias("_digits"))
        if counted.isEmpty():
            return orders
        offset = F.col("kafka_offset")
        same = (F.col("kafka_partition") == F.col("_shard")) & (F.floor((offset - F.pmod(offset, F.lit(WORD))) / WORD) == F.col("_word"))
        held = F.expr(f"shiftright(_digits, cast(pmod(kafka_offset, {WORD}) as int)) & 1") == 1
        return orders.join(counted, same, "left").where(~F.coalesce(held, F.lit(False))).drop("_shard", "_word", "_digits")

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changed values; a batch that is committed already is left as it is."""
        commits = self._commits()
        if batch_id in commits:
            pass_over(changed)
            return
        start = max(commits.values())
        folder = self._path("changelog", f"batch_id={batch_id}")
        _records(changed.where("updates > 0"), start).write.mode("overwrite").parquet(folder)
        last = self.spark.read.schema(CHANGELOG_SCHEMA).parquet(folder).agg(F.max("kafka_offset")).first()[0]
        self._commit(batch_id, start if last is None else last + 1)

    def records(self) -> DataFrame:
        """All records that this worker has appended and committed, in the changelog's columns."""
        batches = [b for b in sorted(self._commits()) if b >= 0]
        if not batches:
            return self.spark.createDataFrame([], CHANGELOG_SCHEMA)
        return self.spark.read.schema(CHANGELOG_SCHEMA).parquet(*[self._path("changelog", f"batch_id={b}") for b in batches])

    def start(
        self, changelog: DataFrame, folder: str, file_glob: str | None = None, trigger: dict | None = None,
        lateness: str | None = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Count the orders topic in ``folder`` on top of the state in ``changelog``."""
        self.restore(changelog)
        entries = self.spark.readStream.schema(_ENTRY).parquet(self._path("restored"))
        zero = F.lit(0).cast("long")
        starting = entries.select("group", "kafka_partition", "key", "count", "amount", zero.alias("n"), zero.alias("cents"), zero.alias("updates"))
        orders = self._not_counted(accepted(parsed_feed(self.spark, folder, file_glob, lateness, max_files_per_trigger)))
        counted = _counted(orders).select(
            "group", "kafka_partition", "key", F.lit(0.0).alias("count"), F.lit(0.0).alias("amount"), "n",
            F.col("revenue_cents").alias("cents"), F.lit(1).cast("long").alias("updates"))
        state = starting.unionByName(counted).groupBy("group", "kafka_partition", "key").agg(
            *[F.sum(c).alias(c) for c in ("count", "amount", "n", "cents", "updates")])
        return (state.writeStream.outputMode("update").foreachBatch(self.append)
                .option("checkpointLocation", self._path("_checkpoint")).trigger(**(trigger or DRAIN)).start())


def last_values(records: DataFrame) -> DataFrame:
    """The last value logged for each key of the service tables: ``topic, kafka_partition, state_key, value``."""
    latest = latest_records(records.where(F.col("topic") != POSITIONS_TOPIC))
    return latest.select(
        "topic", "kafka_partition", F.from_json(F.concat(F.lit("["), "state_key", F.lit("]")), "array<string>")[0].alias("state_key"),
        F.col("state_value").cast("double").alias("value"))
