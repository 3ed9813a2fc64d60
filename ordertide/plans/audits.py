"""Audits, sketches, publishing and reports over the landed topics."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import audits as a
from ordertide.operators import metrics as m
from ordertide.operators import reports, retention
from ordertide.operators import message_schema, sketches
from ordertide.plans.inputs import DEAD_LETTER_FEED, RETRY_FEED, TOPICS, feed_messages, load_orders, load_rejects
from ordertide.session import new_work_dir
from ordertide.sources.publish import append_messages, order_messages
from ordertide.sources.topics import distinct_positions


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the earlier run, grouped by their last error text."""
    return a.dead_letter_summary(load_orders(spark, tables_dir, DEAD_LETTER_FEED))


def repeated_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that arrived at more than one position."""
    return a.repeated_order_ids(load_orders(spark, tables_dir))


def backoff_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each retry on the retry topic waited its exponential backoff."""
    return a.backoff_audit(load_orders(spark, tables_dir, RETRY_FEED))


def order_fate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: retries seen, whether it was dead-lettered, and its last error."""
    return a.order_fate(
        load_orders(spark, tables_dir, RETRY_FEED), load_orders(spark, tables_dir, DEAD_LETTER_FEED))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users."""
    return sketches.approx_distinct_users(load_orders(spark, tables_dir))


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 1% of orders, from a frequent-items sketch."""
    return sketches.approx_heavy_users(load_orders(spark, tables_dir))


def publish_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders published as unkeyed JSON messages to a topic folder, read back."""
    messages = order_messages(load_orders(spark, tables_dir))
    topic = posixpath.join(new_work_dir(spark, "topics"), "orders")
    append_messages(messages, topic)
    return spark.read.parquet(topic)


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, revenue, average and the three top products.

    The per-product totals feed two branches (totals and top three); they are
    checkpointed once so the orders are read once.
    """
    products = m.product_totals(load_orders(spark, tables_dir)).checkpoint(eager=True)
    return reports.metrics_report(products, 3)


def dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards, product revenue, user orders and the twelve-minute throughput series.

    All panels derive from one grouping-sets aggregate, checkpointed once, as
    the live dashboard derives them from one store snapshot.
    """
    collected = m.collect_metrics(load_orders(spark, tables_dir), always_global=True).checkpoint(eager=True)
    return reports.dashboard_from_metrics(collected, 12)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable messages of the orders topic per reject reason."""
    return a.reject_summary(load_rejects(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the orders topic that landed behind newer broker times of their partition."""
    messages = distinct_positions(
        feed_messages(spark, tables_dir).select("kafka_partition", "kafka_offset", "event_ts"))
    return a.late_arrivals(messages)


def daily_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the orders topic: landed, copies, rejects, orders and re-sent orders."""
    from ordertide.sources.decode import parse_orders

    return a.daily_feed_quality(parse_orders(feed_messages(spark, tables_dir)))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and day of the orders topic: messages, late ones and their lateness."""
    messages = distinct_positions(
        feed_messages(spark, tables_dir).select("kafka_partition", "kafka_offset", "event_ts"))
    return a.lateness_profile(messages)


def retry_wait_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual waits between retries on the retry topic, per retry count, against the backoff."""
    return a.retry_wait_profile(load_orders(spark, tables_dir, RETRY_FEED))


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per cause and hour, to tell an outage from bad orders."""
    return a.failure_causes(
        load_orders(spark, tables_dir, RETRY_FEED), load_orders(spark, tables_dir, DEAD_LETTER_FEED))


def lost_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries and dead letters whose preceding message is on no topic."""
    return a.lost_messages(
        load_orders(spark, tables_dir), load_orders(spark, tables_dir, RETRY_FEED),
        load_orders(spark, tables_dir, DEAD_LETTER_FEED))


def net_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product without orders sent twice or given up."""
    return a.net_revenue_by_product(load_orders(spark, tables_dir), load_orders(spark, tables_dir, DEAD_LETTER_FEED))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product texts that senders write in more than one way."""
    return a.product_name_variants(load_orders(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new users that order again in later weeks."""
    return retention.user_retention(load_orders(spark, tables_dir))


def message_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that the messages of each topic carry, and since when."""
    feeds = [feed_messages(spark, tables_dir, feed).withColumn("topic", F.lit(topic)) for feed, topic in TOPICS.items()]
    return message_schema.message_schema_profile(reduce(DataFrame.unionByName, feeds))
