"""Live jobs that keep their own tables: the order log and the daily sales history.

Each micro-batch of the orders topic goes through the same steps:

1. messages whose position was taken in before are left out, and the others are decoded once;
2. the accepted orders and the rejects are stored, and with them the positions seen;
3. the job's own table is brought up to date from the stored orders;
4. one record commits the batch.

A batch that runs again after a stop reads what step 2 stored and writes the rest anew, so
nothing is lost or counted twice.  Readers use committed batches only.

Positions are kept as binary digits, ``WORD`` to a number, and not as a row each.  Messages of any
age are recognised, and a topic without gaps takes about a fiftieth of the rows.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.money import amount_from_cents
from ordertide.functions.timekeys import epoch_day
from ordertide.operators import running
from ordertide.operators.metrics import with_revenue
from ordertide.schema import POSITION
from ordertide.sources.decode import REJECT_COLUMNS, accepted, parse_orders
from ordertide.sources.topics import stream_topic, topic_messages
from ordertide.streaming.store import DRAIN, KeyedStore, is_missing, pass_over

# Positions in one number.
WORD = 62

_COMMIT = "batch_id long, orders long, cents long"


class TopicIntake:
    """Takes in each message of a topic once, however often and in whichever micro-batch it is delivered."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self._positions = KeyedStore(spark, self.path("positions"), ["shard", "word"], ["digits"], "shard int, word long, digits long")

    def path(self, *parts: str) -> str:
        return posixpath.join(self.out_dir, *parts)

    def _unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        offset = F.col("kafka_offset")
        digit = F.pmod(offset, F.lit(WORD))
        keyed = messages.dropDuplicates(POSITION).withColumns({"_word": ((offset - digit) / WORD).cast("long"), "_digit": digit.cast("int")})
        seen = self._positions.read(batch_id - 1)
        held = F.expr("shiftright(digits, _digit) & 1") == 1
        joined = keyed.join(seen, (F.col("kafka_partition") == F.col("shard")) & (F.col("_word") == F.col("word")), "left")
        return joined.where(~F.coalesce(held, F.lit(False))).drop("shard", "word")

    def take_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new messages and positions; after a stop, read what was stored."""
        folder = self.path("taken", f"batch_id={batch_id}")
        if self._positions.is_committed(batch_id):
            pass_over(batch)
            return self.spark.read.parquet(folder)
        # Decoding costs most.  After the shuffle that finds copies, it is spread over all tasks, also for a topic of few files.
        parsed = parse_orders(self._unseen(topic_messages(batch).drop("msg_key"), batch_id))
        # Payloads are kept for rejects only.
        slim = parsed.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        slim.write.mode("overwrite").parquet(folder)
        taken = self.spark.read.parquet(folder)
        # Digits of one word are all different, so their sum holds each of them.
        words = taken.groupBy(F.col("kafka_partition").alias("shard"), F.col("_word").alias("word")).agg(
            (F.sum(F.expr("shiftleft(1L, _digit)")) + F.coalesce(F.first("digits"), F.lit(0))).alias("digits"))
        self._positions.write_batch(words, batch_id)
        return taken


class OrderBatches(TopicIntake):
    """Takes in each message of the orders topic once; subclasses keep a table of their own."""

    def _commits(self) -> dict[int, tuple[int, int]]:
        """Orders and cents taken in up to and including each committed batch."""
        try:
            rows = self.spark.read.schema(_COMMIT).parquet(self.path("commits")).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return {}
        return {row.batch_id: (row.orders, row.cents) for row in rows}

    def committed(self, name: str, schema: str) -> DataFrame:
        """One of the job's tables over all committed batches."""
        paths = [self.path(name, f"batch_id={b}") for b in sorted(self._commits())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rejects(self) -> DataFrame:
        """Messages that could not be decoded, each once, with the reason."""
        rows = self.committed("taken", "kafka_partition int, kafka_offset long, event_ts timestamp, payload string, reason string")
        return rows.where("reason is not null").select(*REJECT_COLUMNS)

    def run_batch(self, batch: DataFrame, batch_id: int) -> None:
        commits = self._commits()
        if batch_id in commits:
            pass_over(batch)
            return
        orders = with_revenue(accepted(self.take_in(batch, batch_id)))
        before = commits[max(commits)] if commits else (0, 0)
        self.update(orders, batch_id, *before)
        total = orders.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("cents")).first()
        row = self.spark.createDataFrame([(batch_id, before[0] + total.n, before[1] + total.cents)], _COMMIT)
        row.coalesce(1).write.mode("append").parquet(self.path("commits"))

    def update(self, orders: DataFrame, batch_id: int, orders_before: int, cents_before: int) -> None:
        """Bring the job's table up to date with the batch's orders (with ``revenue_cents``)."""
        raise NotImplementedError

    def start(
        self, folder: str, file_glob: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Take in the orders topic in ``folder``."""
        return (stream_topic(self.spark, folder, file_glob, max_files_per_trigger).writeStream.foreachBatch(self.run_batch)
                .option("checkpointLocation", self.path("_checkpoint")).trigger(**(trigger or DRAIN)).start())


class OrderLog(OrderBatches):
    """One row per order with the running values reached, in the order in which orders are taken in.

    Within a batch, orders are numbered by time and position.  Values run within ranges of
    equal size and are then raised by what earlier ranges and batches hold, so neither the
    batch nor one user's orders are ever in a single task.
    """

    SCHEMA = ("kafka_partition int, kafka_offset long, order_id string, user_id string, revenue double, order_no long, "
              "user_order_no long, cum_revenue double, cum_avg double")
    # Order columns that only ``added`` needs.
    DETAILS: list[str] = []

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self._users = KeyedStore(spark, self.path("users"), ["user_id"], ["orders"], "user_id string, orders long")

    def update(self, orders: DataFrame, batch_id: int, orders_before: int, cents_before: int) -> None:
        slim = orders.select(*running.ORDER_KEYS, "order_id", "user_id", "revenue_cents", *self.DETAILS)
        numbered = running.running_user_orders(running.running_totals(running.ranged(slim)))
        users = self._users.read(batch_id - 1).withColumnRenamed("orders", "_before")
        number, cents = F.col("order_no") + orders_before, F.col("cum_revenue_cents") + cents_before
        counted = numbered.join(users, "user_id", "left").withColumn("user_order_no", F.col("user_order_no") + F.coalesce("_before", F.lit(0)))
        rows = counted.select(
            "kafka_partition", "kafka_offset", "order_id", "user_id", amount_from_cents("revenue_cents").alias("revenue"),
            number.alias("order_no"), "user_order_no",
            amount_from_cents(cents).alias("cum_revenue"), (cents.cast("double") / (number * 100.0)).alias("cum_avg"), *self.added())
        folder = self.path("log", f"batch_id={batch_id}")
        rows.write.mode("overwrite").parquet(folder)
        reached = self.spark.read.schema(self.SCHEMA).parquet(folder).groupBy("user_id").agg(F.max("user_order_no").alias("orders"))
        if not self._users.is_committed(batch_id):
            self._users.write_batch(reached, batch_id)

    def added(self) -> list[Column]:
        """Further columns of the log."""
        return []

    def rows(self) -> DataFrame:
        """The log as of the last committed batch."""
        return self.committed("log", self.SCHEMA)


class OrderTotals(OrderLog):
    """Per-user order counts and the all-time revenue, with one log line per order.

    The order log keeps both already: each user's last order number, and the cents
    taken in with each batch.
    """

    DETAILS = ["product", "quantity"]
    _TOTALS = "state_table string, state_key string, value double"

    def added(self) -> list[Column]:
        return ["product", "quantity", running.order_line().alias("line")]

    def lines(self) -> DataFrame:
        """One log line per order as of the last committed batch."""
        return self.committed("log", "kafka_partition int, kafka_offset long, order_id string, product string, quantity long, "
                                     "revenue double, user_order_no long, order_no long, line string")

    def totals(self) -> DataFrame:
        """Both state tables as of the last committed batch; the revenue is 0 before any order."""
        commits = self._commits()
        last = max(commits, default=-1)
        cents = commits[last][1] if commits else 0
        users = self._users.read(last).select(
            F.lit("order_count_by_user").alias("state_table"), F.col("user_id").alias("state_key"), F.col("orders").cast("double").alias("value"))
        revenue = self.spark.createDataFrame([("total_revenue", "all", cents)], "state_table string, state_key string, cents long")
        return users.unionByName(revenue.select("state_table", "state_key", amount_from_cents("cents").alias("value")))


class DailySales(OrderBatches):
    """Orders, units, buyers and revenue per UTC day and product, corrected when orders arrive late.

    Every batch adds one row per day, product and user that it holds.  The days that it
    touches are then summed up anew from all such rows, which also makes the number of
    buyers exact; other days are neither read nor written.
    """

    _FACTS = "product string, user_id string, orders long, units long, cents long, day int"
    _DAYS = "day int, product string, orders long, units long, buyers long, cents long"

    def update(self, orders: DataFrame, batch_id: int, orders_before: int, cents_before: int) -> None:
        facts = orders.groupBy(epoch_day("event_ts").alias("day"), "product", "user_id").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("revenue_cents").alias("cents"))
        folder = self.path("facts", f"batch_id={batch_id}")
        facts.repartition("day", F.pmod(F.xxhash64("user_id"), F.lit(8))).write.mode("overwrite").partitionBy("day").parquet(folder)
        mine = self.spark.read.schema(self._FACTS).parquet(folder)
        touched = [row.day for row in mine.select("day").distinct().collect()]  # some days of a calendar
        earlier = self.committed("facts", self._FACTS) if self._commits() else mine.where("false")
        users = mine.unionByName(earlier.where(F.col("day").isin(touched))).groupBy("day", "product", "user_id").agg(
            *[F.sum(c).alias(c) for c in ("orders", "units", "cents")])
        days = users.groupBy("day", "product").agg(
            F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("buyers"), F.sum("cents").alias("cents"))
        days.write.mode("overwrite").parquet(self.path("days", f"batch_id={batch_id}"))

    def history(self) -> DataFrame:
        """The sales history as of the last committed batch: each day as last summed up."""
        paths = [self.path("days", f"batch_id={b}") for b in sorted(self._commits())]
        if not paths:
            rows = self.spark.createDataFrame([], f"{self._DAYS}, batch_id long")
        else:
            rows = self.spark.read.schema(f"{self._DAYS}, batch_id long").option("basePath", self.path("days")).parquet(*paths)
        latest = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["day", "batch_id"]).select(
            F.date_from_unix_date("day").alias("day"), "product", "orders", "units", "buyers", amount_from_cents("cents").alias("revenue"))
