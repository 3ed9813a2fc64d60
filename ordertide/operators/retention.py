"""Whether users come back: shares of weekly cohorts that order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.timekeys import epoch_day


def user_retention(orders: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, users, share``: users by the week of their first order and of later ones.

    An order sent again under its id counts once, when it first came.  Weeks begin on
    Monday, UTC.  A user is reduced to the weeks with orders before cohorts are
    formed, so a user with most of the orders weighs no more than others.
    """
    day = epoch_day("event_ts")
    monday = day - F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    first = orders.select("order_id", "user_id", monday.alias("week"), "event_ts", "kafka_partition", "kafka_offset").groupBy("order_id").agg(
        F.min_by(F.struct("user_id", "week"), F.struct("event_ts", "kafka_partition", "kafka_offset")).alias("o"))
    weeks = first.groupBy("o.user_id").agg(F.collect_set("o.week").alias("weeks"))
    counts = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(
        F.count(F.lit(1)).alias("users"))
    # One row per pair of weeks is left here; all users of a cohort order in its own week.
    cohort = F.max("users").over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_from_unix_date("cohort").alias("cohort_week"), ((F.col("week") - F.col("cohort")) / 7).cast("long").alias("weeks_later"),
        "users", (F.col("users") / cohort).alias("share"))
