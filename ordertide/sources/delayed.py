"""A topic folder whose messages are delivered when they fall due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.timekeys import epoch_day


class DelayedTopic:
    """Messages with a ``due_ts``, stored in one folder for each UTC day on which they fall due.

    Files are sorted by due time.  A reader opens only the days since it last asked, and of
    their files only the parts whose times it needs.
    """

    def __init__(self, spark: SparkSession, topic_dir: str):
        self.spark, self.topic_dir = spark, topic_dir

    def append(self, messages: DataFrame) -> None:
        """Store messages; all need a ``due_ts``.

        Rows of a day are brought together first, so that a folder gets few files.  A
        day with very many messages is split over several tasks.
        """
        due = F.coalesce("due_ts", F.raise_error(F.lit("a delayed message has no due_ts")).cast("timestamp"))
        rows = messages.withColumn("due_ts", due).withColumn("due_day", epoch_day("due_ts"))
        rows.hint("rebalance", "due_day").sortWithinPartitions("due_day", "due_ts").write.mode("append").partitionBy("due_day").parquet(self.topic_dir)

    def due(self, until: dt.datetime | None, after: dt.datetime | None = None) -> DataFrame:
        """Messages that fall due up to ``until`` and, if given, later than ``after``.

        A consumer passes the clock, and the clock of its last call as ``after``: it then
        gets each message once and none early.  Messages must be appended before they are
        due.  With no clock there is nothing to deliver.
        """
        clock = F.lit(until).cast("timestamp")
        wanted = (F.col("due_day") <= epoch_day(clock)) & (F.col("due_ts") <= clock)
        if after is not None:
            last = F.lit(after).cast("timestamp")
            wanted &= (F.col("due_day") >= epoch_day(last)) & (F.col("due_ts") > last)
        return self.spark.read.parquet(self.topic_dir).where(wanted).drop("due_day")
