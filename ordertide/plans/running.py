"""Running counts and totals over the landed orders topic, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import running as rn
from ordertide.plans.inputs import load_orders


def running_user_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order numbered within its user's orders so far."""
    numbered = rn.running_user_orders(load_orders(spark, tables_dir).select(*rn.ORDER_KEYS, "user_id"))
    return numbered.select("kafka_partition", "kafka_offset", "user_id", "user_order_no")


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global order count, revenue and average after each order."""
    return rn.running_totals_rows(load_orders(spark, tables_dir))


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per order with revenue and the user's running count."""
    return rn.order_log(load_orders(spark, tables_dir))
