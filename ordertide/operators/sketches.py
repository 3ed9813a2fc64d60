"""Approximate counts in bounded memory.

* distinct users: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register array per task merged across tasks;
* heavy users: a frequent-items sketch (``approx_top_k``), a fixed number of
  counters per task merged across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_users(orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``users_estimate``, an HLL++ estimate of distinct user ids."""
    return orders.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_heavy_users(orders: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Users with at least ``support`` of all orders, with counts within ``error`` of all orders.

    All users at ``support`` are reported and none below ``support - error``.  The sketch
    tracks ``7 / error`` users, which keeps its counts within half the error.
    """
    most = math.ceil(1 / (support - error))
    top = orders.agg(F.expr(f"approx_top_k(user_id, {most}, {math.ceil(7 / error)})").alias("top"), F.count(F.lit(1)).alias("n"))
    return top.select("n", F.inline("top")).where(F.col("count") >= (support - error / 2) * F.col("n")).select(
        F.col("item").alias("user_id"), F.col("count").cast("double").alias("orders_estimate"))
