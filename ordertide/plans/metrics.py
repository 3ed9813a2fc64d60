"""Batch metric reports over the landed orders topic.

Orders are the accepted messages of ``order_feed``, one per position; an order
id repeated at another position counts again, as the live metrics do.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.timekeys import minute_label
from ordertide.operators import exports, forecast
from ordertide.operators import metrics as m
from ordertide.plans.inputs import feed_messages, load_orders, load_rejects
from ordertide.sources.topics import distinct_positions

# Read time of reports over the landed feed: the close of its last day.
AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
# The day that the forecast plans for.
FORECAST_DAY = datetime(2026, 3, 31, tzinfo=timezone.utc)


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw orders topic, one row per position, payloads untouched."""
    return distinct_positions(feed_messages(spark, tables_dir))


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders decoded from the orders topic."""
    return load_orders(spark, tables_dir)


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the orders topic that break the order schema, with a reason."""
    return load_rejects(spark, tables_dir)


def order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's revenue in exact cents, as a double."""
    return m.order_revenue(load_orders(spark, tables_dir))


def orders_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per user."""
    return m.orders_by_user(load_orders(spark, tables_dir))


def orders_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per product."""
    return m.orders_by_product(load_orders(spark, tables_dir))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product, unrounded."""
    return m.revenue_by_product(load_orders(spark, tables_dir))


def total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders."""
    return m.total_orders(load_orders(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of all orders."""
    return m.total_revenue(load_orders(spark, tables_dir))


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order, unrounded."""
    return m.avg_order_value(load_orders(spark, tables_dir))


def metrics_summary(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Order count, revenue and average order value, stamped with the given read time."""
    return m.metrics_summary(load_orders(spark, tables_dir), as_of)


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct products."""
    return m.distinct_products(load_orders(spark, tables_dir))


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct users."""
    return m.distinct_users(load_orders(spark, tables_dir))


def product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product order count and revenue.

    Both product tables come from the same orders, so one aggregate gives both
    columns and every product on both sides: the full outer join of
    :func:`ordertide.operators.metrics.product_metrics` is needed only for
    tables kept apart, such as restored state.
    """
    return m.product_rows(m.product_totals(load_orders(spark, tables_dir)))


def product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product seen, once: the keys of the one per-product aggregate."""
    return m.product_totals(load_orders(spark, tables_dir)).select("product")


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-revenue products."""
    return m.top_products(m.revenue_cents_by_product(load_orders(spark, tables_dir)), 3)


def throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per UTC calendar minute."""
    return m.throughput_per_minute(load_orders(spark, tables_dir))


def throughput_by_clock_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per HH:mm label, all days merged."""
    return m.throughput_by_clock_minute(load_orders(spark, tables_dir))


def recent_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen latest busy minutes."""
    return m.recent_throughput(m.throughput_per_minute(load_orders(spark, tables_dir)), 15)


def throughput_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve latest busy minutes, for a chart."""
    return m.throughput_series(m.throughput_per_minute(load_orders(spark, tables_dir)), 12)


def collect_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global, user, product and minute counts and revenue in one aggregation."""
    return m.metrics_rows(m.collect_metrics(load_orders(spark, tables_dir), always_global=True))


def export_summary_json(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The summary as one JSON document."""
    summary = metrics_summary(spark, tables_dir, as_of)
    return exports.summary_json(summary)


def export_users_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per user as one JSON document."""
    users = m.orders_by_user(load_orders(spark, tables_dir))
    return exports.keyed_json(spark, users, "user_id", F.col("orders"))


def export_products_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product orders and revenue as one JSON document."""
    products = m.product_rows(m.product_totals(load_orders(spark, tables_dir)))
    return exports.keyed_json(
        spark, products, "product", F.struct(F.col("orders"), F.col("revenue")))


def export_throughput_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen latest busy minutes as one JSON document."""
    recent = m.recent_throughput(m.throughput_per_minute(load_orders(spark, tables_dir)), 15)
    labelled = recent.select(minute_label("minute_start").alias("minute"), "orders")
    return exports.keyed_json(spark, labelled, "minute", F.col("orders"))



def order_forecast(spark: SparkSession, tables_dir: str, as_of: datetime = FORECAST_DAY) -> DataFrame:
    """Expected orders per product for every hour of the coming day."""
    return forecast.order_forecast(load_orders(spark, tables_dir), as_of)
