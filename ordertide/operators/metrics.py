"""Order metrics: counts, revenue, averages, per-user/product/minute tables, top-k.

Inputs are decoded orders (one row per position).  Revenue is kept in exact
``bigint`` cents through every sum and converted to a two-decimal double only
on output.  Grouped operators work on batch and streaming DataFrames; sorts,
limits and exact distinct counts are for batch tables and snapshots.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.money import (
    amount_from_cents,
    avg_amount_half_up,
    ratio_amount,
    revenue_cents,
)
from ordertide.functions.timekeys import clock_label, minute_label, minute_of_day, minute_start


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue_cents``: unit price rounded half away from zero, times quantity."""
    return orders.withColumn("revenue_cents", revenue_cents("price", "quantity"))


def order_revenue(orders: DataFrame) -> DataFrame:
    """Position, order id, quantity, price and the order's revenue as a double."""
    return with_revenue(orders).select(
        "kafka_partition", "kafka_offset", "order_id", "quantity", "price",
        amount_from_cents("revenue_cents").alias("revenue"),
    )


def _sum_cents() -> Column:
    return F.coalesce(F.sum("revenue_cents"), F.lit(0).cast("bigint"))


def orders_by_user(orders: DataFrame) -> DataFrame:
    """Number of orders (not units) per exact ``user_id`` text."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))


def orders_by_product(orders: DataFrame) -> DataFrame:
    """Number of orders (not units) per exact product text."""
    return orders.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))


def revenue_cents_by_product(orders: DataFrame) -> DataFrame:
    """Exact revenue per product in cents (``product``, ``revenue_cents``)."""
    return with_revenue(orders).groupBy("product").agg(_sum_cents().alias("revenue_cents"))


def revenue_by_product(orders: DataFrame) -> DataFrame:
    """Revenue per product, summed exactly and returned unrounded as a double."""
    return revenue_cents_by_product(orders).select(
        "product", amount_from_cents("revenue_cents").alias("revenue"))


def product_totals(orders: DataFrame) -> DataFrame:
    """Per product in one aggregate: ``orders`` and exact ``revenue_cents``."""
    return with_revenue(orders).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"), _sum_cents().alias("revenue_cents"))


def order_totals(orders: DataFrame) -> DataFrame:
    """One row: ``orders`` count and exact ``revenue_cents``; zeros for no input."""
    return with_revenue(orders).agg(
        F.count(F.lit(1)).alias("orders"), _sum_cents().alias("revenue_cents"))


def total_orders(orders: DataFrame) -> DataFrame:
    """One row: the number of orders; 0 for no input."""
    return orders.agg(F.count(F.lit(1)).alias("orders"))


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: the exact sum of order revenue; 0 for no input."""
    return order_totals(orders).select(amount_from_cents("revenue_cents").alias("revenue"))


def avg_order_value(orders: DataFrame) -> DataFrame:
    """One row: revenue per order (not per unit), unrounded; 0 for no input."""
    return order_totals(orders).select(
        ratio_amount("revenue_cents", "orders").alias("avg_order_value"))


def metrics_summary(orders: DataFrame, as_of: datetime | Column | None = None) -> DataFrame:
    """One row: order count, revenue and average (both rounded half up to cents), read time.

    ``as_of`` defaults to the query's current timestamp; pass a fixed value for
    reproducible reports.
    """
    if as_of is None:
        stamp = F.current_timestamp()
    elif isinstance(as_of, Column):
        stamp = as_of
    else:
        stamp = F.lit(as_of).cast("timestamp")
    return order_totals(orders).select(
        F.col("orders").alias("total_orders"),
        amount_from_cents("revenue_cents").alias("total_revenue"),
        avg_amount_half_up("revenue_cents", "orders").alias("avg_order_value"),
        stamp.alias("as_of"),
    )


def distinct_products(orders: DataFrame) -> DataFrame:
    """One row: the exact number of distinct product texts."""
    return orders.agg(F.count_distinct("product").alias("products"))


def distinct_users(orders: DataFrame) -> DataFrame:
    """One row: the exact number of distinct user ids."""
    return orders.agg(F.count_distinct("user_id").alias("users"))


def product_metrics(counts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Full outer join of per-product order counts and revenue; a missing side is 0.

    ``counts`` has ``product, orders``; ``revenue`` has ``product, revenue``
    (double) or ``product, revenue_cents``.  Revenue is rounded half up to cents.
    When both sides are aggregates of the same input they are already hash
    partitioned by product, so the join adds no shuffle.
    """
    if "revenue_cents" in revenue.columns:
        rev = revenue.select("product", "revenue_cents")
    else:
        rev = revenue.select(
            "product", (F.col("revenue").cast("decimal(38,2)") * 100).cast("bigint").alias("revenue_cents"))
    joined = counts.select("product", "orders").join(rev, "product", "full_outer")
    return joined.select(
        "product",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        amount_from_cents(F.coalesce("revenue_cents", F.lit(0).cast("bigint"))).alias("revenue"),
    )


def product_keys(counts: DataFrame, revenue: DataFrame) -> DataFrame:
    """Every product key of either table, once."""
    return counts.select("product").union(revenue.select("product")).distinct()


def throughput_per_minute(orders: DataFrame) -> DataFrame:
    """Orders per UTC calendar minute of event time; empty minutes are absent."""
    return (orders.groupBy(minute_start("event_ts").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("orders")))


def throughput_by_clock_minute(orders: DataFrame) -> DataFrame:
    """Orders per ``HH:mm`` label in UTC, merging all days (at most 1440 rows).

    Grouping is on the integer minute of the day; only the result rows are
    rendered as text.
    """
    counts = (orders.groupBy(minute_of_day("event_ts").alias("minute_of_day"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return counts.select(clock_label("minute_of_day").alias("minute_label"), "orders")


def recent_throughput(buckets: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` latest minute buckets (by ``minute_start``), in time order.

    A top-k over the bucket table: each task keeps its ``n`` latest buckets and
    only those are merged.
    """
    return buckets.orderBy(F.col("minute_start").desc()).limit(n).orderBy("minute_start")


def throughput_series(buckets: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` latest minute buckets, for a chart."""
    return recent_throughput(buckets, n)


def top_products(revenue_cents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest exact revenue.

    Ranking uses unrounded revenue, ties go to the smaller product text in UTF-8
    byte order; output revenue is rounded half up to cents.
    """
    top = revenue_cents.orderBy(F.col("revenue_cents").desc(), F.col("product").asc()).limit(k)
    return top.select("product", "revenue_cents").withColumn(
        "rank_no",
        F.row_number().over(
            _single_window_over_k(["revenue_cents", "product"])
        ).cast("int"),
    ).select("rank_no", "product", amount_from_cents("revenue_cents").alias("revenue"))


def _single_window_over_k(order_cols: list[str]):
    # Numbering the k rows that survive the limit; k is small and fixed.
    from pyspark.sql import Window

    return Window.orderBy(F.col(order_cols[0]).desc(), F.col(order_cols[1]).asc())


# Grain labels of collect_metrics rows.
GRAINS = ["global", "user", "product", "minute"]


def collect_metrics(orders: DataFrame, always_global: bool = False) -> DataFrame:
    """Global, per-user, per-product and per-minute order counts and revenue, one pass.

    A single aggregation over grouping sets: each order is expanded once per
    grain and partially aggregated before the shuffle, so a hot user or product
    never concentrates raw rows in one task.  ``group_key`` is null for the
    global row, the user id, the product text, or the ``yyyy-MM-dd HH:mm`` UTC
    minute.  Revenue is exact and unrounded.  Works on streaming DataFrames in
    update or complete mode.

    Grouping sets give no row at all for an empty input.  With
    ``always_global`` (batch only) one marker row that weighs nothing joins the
    input, so the global row (0 orders, 0 revenue) is always there without a
    second pass; the empty groups the marker opens in the other grains are
    dropped.
    """
    keyed = with_revenue(orders).select(
        "user_id", "product", minute_start("event_ts").alias("minute"), "revenue_cents",
        F.lit(1).cast("bigint").alias("_weight"))
    if always_global:
        marker = orders.sparkSession.createDataFrame([(None, None, None, 0, 0)], keyed.schema)
        keyed = keyed.unionByName(marker)
    agg = keyed.groupingSets(
        [[], ["user_id"], ["product"], ["minute"]], "user_id", "product", "minute"
    ).agg(
        F.sum("_weight").alias("orders"),
        _sum_cents().alias("revenue_cents"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: user_id=4, product=2, minute=1; a set bit means "not grouped".
    grain = (F.when(F.col("_gid") == 7, "global")
             .when(F.col("_gid") == 3, "user")
             .when(F.col("_gid") == 5, "product")
             .otherwise("minute"))
    # Minutes are grouped as timestamps and rendered only on the result rows.
    key = (F.when(F.col("_gid") == 3, F.col("user_id"))
           .when(F.col("_gid") == 5, F.col("product"))
           .when(F.col("_gid") == 6, minute_label("minute")))
    rows = agg.select(grain.alias("grain"), key.alias("group_key"), "orders", "revenue_cents")
    if always_global:
        rows = rows.filter((F.col("grain") == "global") | (F.col("orders") > 0))
    return rows


def product_rows(totals: DataFrame) -> DataFrame:
    """``product_totals`` output as ``product, orders, revenue`` (revenue as a double)."""
    return totals.select("product", "orders", amount_from_cents("revenue_cents").alias("revenue"))


def metrics_rows(collected: DataFrame) -> DataFrame:
    """``collect_metrics`` output with revenue as a double, in the published columns."""
    return collected.select(
        "grain", "group_key", "orders", amount_from_cents("revenue_cents").alias("revenue"))


def with_global_row(spark: SparkSession, collected: DataFrame) -> DataFrame:
    """Ensure the global row exists (0 orders, 0 revenue) for empty input.

    Grouping sets produce no row at all from an empty input; the fallback row is
    added only when the aggregate has no global row.
    """
    zero = spark.createDataFrame(
        [("global", None, 0, 0)],
        T.StructType([
            T.StructField("grain", T.StringType()),
            T.StructField("group_key", T.StringType()),
            T.StructField("orders", T.LongType()),
            T.StructField("revenue_cents", T.LongType()),
        ]),
    )
    present = collected.filter(F.col("grain") == "global").select("grain")
    missing = zero.join(present, "grain", "left_anti")
    return collected.unionByName(missing)


def metric_lookup(table: DataFrame, keys: DataFrame, key_cols: list[str], value_col: str = "value") -> DataFrame:
    """Read requested keys from a keyed table; absent keys read as 0.

    ``keys`` holds the requested key tuples; the result has one row per request.
    """
    values = table.groupBy(*key_cols).agg(F.sum(value_col).alias(value_col))
    return keys.select(*key_cols).join(values, key_cols, "left").select(
        *key_cols, F.coalesce(F.col(value_col), F.lit(0.0)).cast("double").alias(value_col))
