"""Reports and dashboard data computed from one snapshot of the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.money import amount_from_cents, avg_amount_half_up
from ordertide.operators import metrics as m

_TOP = T.ArrayType(T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
]))


def metrics_report(products: DataFrame, k: int = 3) -> DataFrame:
    """One row: order count, revenue, average and the ``k`` top-revenue products.

    ``products`` has ``product, orders, revenue_cents`` (one row per product).
    The totals and the top-k list are single-row results merged by a union and
    a one-group aggregate.
    """
    totals = products.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("bigint").alias("c"),
    ).select(
        F.col("n").alias("total_orders"),
        amount_from_cents("c").alias("total_revenue"),
        avg_amount_half_up("c", "n").alias("avg_order_value"),
        F.lit(None).cast(_TOP).alias("top_products"),
    )
    top = m.top_products(products, k).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank_no", "product", "revenue"))),
            lambda s: F.struct(s["product"].alias("product"), s["revenue"].alias("revenue")),
        ).alias("top_products"))
    top = top.select(
        F.lit(None).cast("bigint").alias("total_orders"),
        F.lit(None).cast("double").alias("total_revenue"),
        F.lit(None).cast("double").alias("avg_order_value"),
        F.col("top_products").cast(_TOP).alias("top_products"))
    merged = totals.unionByName(top)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in merged.columns])


def dashboard_from_metrics(collected: DataFrame, series_minutes: int = 12) -> DataFrame:
    """Dashboard rows (panel, label, value) from one ``collect_metrics`` result.

    ``collected`` has ``grain, group_key, orders, revenue_cents`` and a global
    row.  It is read by several branches, so callers pass a materialized result
    (a store snapshot or a checkpoint) to keep the orders from being read again.
    """
    products = collected.filter(F.col("grain") == "product").select(
        F.col("group_key").alias("product"), "orders", "revenue_cents")
    totals = collected.filter(F.col("grain") == "global").select(
        F.col("orders").alias("n"), F.col("revenue_cents").alias("c"))
    product_count = products.agg(F.count(F.lit(1)).alias("p"))
    card_rows = totals.select(F.explode(F.array(
        F.struct(F.lit("total_orders").alias("label"), F.col("n").cast("double").alias("value")),
        F.struct(F.lit("total_revenue").alias("label"), amount_from_cents("c").alias("value")),
        F.struct(F.lit("avg_order_value").alias("label"), avg_amount_half_up("c", "n").alias("value")),
    )).alias("r")).select(F.lit("card").alias("panel"), "r.label", "r.value")
    product_card = product_count.select(
        F.lit("card").alias("panel"), F.lit("products").alias("label"), F.col("p").cast("double").alias("value"))
    product_panel = products.select(
        F.lit("product_revenue").alias("panel"), F.col("product").alias("label"),
        amount_from_cents("revenue_cents").alias("value"))
    user_panel = collected.filter(F.col("grain") == "user").select(
        F.lit("user_orders").alias("panel"), F.col("group_key").alias("label"),
        F.col("orders").cast("double").alias("value"))
    minutes = collected.filter(F.col("grain") == "minute").select(
        F.col("group_key").alias("label"), F.col("orders").cast("double").alias("value"))
    series = (minutes.orderBy(F.col("label").desc()).limit(series_minutes)
              .select(F.lit("throughput").alias("panel"), "label", "value"))
    return card_rows.unionByName(product_card).unionByName(product_panel).unionByName(user_panel).unionByName(series)
