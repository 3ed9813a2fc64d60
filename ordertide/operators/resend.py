"""Sending orders back to a topic: dead letters after a fault is mended, and retries lost in a crash.

Both are started by hand and may be started again, or stop half way.  Each run first stores what
it is going to send (:class:`SentOnce`), so no order is sent twice and none is left out.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.handlers import FAIL_MARKER
from ordertide.schema import ORDER_FIELDS, POSITION
from ordertide.sources.publish import order_messages

_MESSAGE = ["topic", *POSITION, *ORDER_FIELDS]


def orders_to_redrive(dead: DataFrame, marker: str = FAIL_MARKER) -> DataFrame:
    """The latest dead letter of every order that can succeed, as a new order with its full number of attempts.

    ``dead`` holds decoded dead letters.  Orders whose id holds ``marker`` are left out:
    validation rejects them whatever was mended.
    """
    order = F.struct("event_ts", *POSITION)
    latest = dead.where(~F.col("order_id").contains(marker)).groupBy("order_id").agg(
        F.max_by(F.struct(*POSITION, "user_id", "product", "quantity", "price"), order).alias("r"))
    return latest.select(
        F.lit("orders_dlq").alias("topic"), *[F.col("r")[c].alias(c) for c in POSITION], "order_id",
        *[F.col("r")[c].alias(c) for c in ("user_id", "product", "quantity", "price")],
        F.lit(0).cast("long").alias("retry_count"), F.lit("").alias("error_message"))


def lost_retries(orders: DataFrame, retries: DataFrame, dead: DataFrame, marker: str = FAIL_MARKER) -> DataFrame:
    """Orders that must have ended as dead letters and did not, each with its latest message.

    Takes decoded orders, retries and dead letters while the retry service stands still.  An order
    whose id holds ``marker`` never succeeds.  It counts as lost if it was retried, or arrived
    after the first retry and so while the service ran, and no dead letter names it.
    """
    def marked(rows: DataFrame, topic: str, retried: bool) -> DataFrame:
        return rows.where(F.col("order_id").contains(marker)).select(
            F.lit(topic).alias("topic"), F.lit(retried).alias("retried"), "event_ts", *POSITION, *ORDER_FIELDS)

    began = retries.agg(F.min("event_ts")).first()[0]
    seen = marked(orders, "orders", False).unionByName(marked(retries, "orders_retry", True))
    served = F.col("retried") | (F.col("event_ts") >= F.lit(began).cast("timestamp"))
    rest = [c for c in _MESSAGE if c != "order_id"]
    latest = seen.groupBy("order_id").agg(
        F.max_by(F.struct(*rest), F.struct("event_ts", "retried", *POSITION)).alias("r"), F.bool_or(served).alias("served"))
    return latest.where("served").join(dead.select("order_id").distinct(), "order_id", "left_anti").select(
        *[F.col("order_id") if c == "order_id" else F.col("r")[c].alias(c) for c in _MESSAGE])


class SentOnce:
    """A ledger of messages sent on to a topic folder.

    A run goes through two records.  ``planned`` says that its messages are stored in the ledger;
    ``sent``, that the topic has them.  A run that stopped between the two is completed by
    the next one, which writes the same messages to the same folder of the topic again.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str, topic_dir: str):
        self.spark = spark
        self.ledger_dir, self.topic_dir = ledger_dir.rstrip("/"), topic_dir.rstrip("/")

    def _runs(self, state: str) -> list[int]:
        try:
            rows = self.spark.read.schema("run long").parquet(posixpath.join(self.ledger_dir, state)).distinct().collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(row.run for row in rows)

    def _record(self, state: str, run: int) -> None:
        self.spark.createDataFrame([(run,)], "run long").coalesce(1).write.mode("append").parquet(posixpath.join(self.ledger_dir, state))

    def _planned(self, run: int) -> str:
        return posixpath.join(self.ledger_dir, "messages", f"run={run}")

    def _deliver(self, run: int) -> None:
        messages = order_messages(self.spark.read.parquet(self._planned(run)))
        messages.write.mode("overwrite").parquet(posixpath.join(self.topic_dir, f"resent={run}"))
        self._record("sent", run)

    def send(self, orders: DataFrame) -> DataFrame:
        """Send the orders whose message no earlier run has dealt with; returns those sent now.

        ``orders`` has ``topic``, the position of the message and the order fields.  If an
        earlier run stopped half way, its messages go out first.
        """
        planned = self._runs("planned")
        for run in sorted(set(planned) - set(self._runs("sent"))):
            self._deliver(run)
        if planned:
            dealt_with = self.spark.read.parquet(*map(self._planned, planned)).select("topic", *POSITION)
            orders = orders.join(dealt_with, ["topic", *POSITION], "left_anti")
        run = planned[-1] + 1 if planned else 0
        orders.select(*_MESSAGE).write.mode("overwrite").parquet(self._planned(run))
        self._record("planned", run)
        self._deliver(run)
        return self.spark.read.parquet(self._planned(run))
