"""Erasing users from the landed tables."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.erasure import mark_messages, mark_state
from ordertide.plans.inputs import STATE_CHANGELOG, TOPICS
from ordertide.session import new_work_dir
from ordertide.sources.topics import table_path

# Users whose erasure is pending.
USER_IDS = ("user_500", "user_1000")


def erase_users_job(
    spark: SparkSession, tables_dir: str, user_ids: tuple[str, ...] = USER_IDS, out_dir: str | None = None
) -> DataFrame:
    """Positions of all records of the given users, left out of new copies of the topics and the changelog.

    ``out_dir`` gets the four tables without these records and, in ``erased``, their positions.
    It must not hold them yet.  The landed tables stay until you replace them by the new
    ones.  Do so while the services stand still, as records that land after the job's
    start may be missing.
    """
    if not user_ids:
        raise ValueError("no user ids given")
    out_dir = out_dir or new_work_dir(spark, "erasure")
    marked = {}
    for name in [*TOPICS, STATE_CHANGELOG]:
        rows = spark.read.parquet(table_path(tables_dir, name))
        marked[name] = (mark_messages if name in TOPICS else mark_state)(rows, list(user_ids))
        marked[name].where("not erase").select("record.*").write.parquet(table_path(out_dir, name))
    positions = [
        rows.where("erase").select(
            (F.lit(TOPICS[name]) if name in TOPICS else F.col("record.topic")).alias("topic"), "record.kafka_partition", "record.kafka_offset")
        for name, rows in marked.items()
    ]
    erased = posixpath.join(out_dir, "erased")
    reduce(DataFrame.unionByName, positions).distinct().write.parquet(erased)
    return spark.read.parquet(erased)
