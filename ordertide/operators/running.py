"""Running values in arrival order: per-user order numbers and global running totals.

Orders are taken in the order of ``event_ts``, then ``kafka_partition``, then
``kafka_offset`` (unique per message).  A window over the whole feed, or over a
single hot user, would put every row of that window in one task.  Instead:

1. range-partition the orders on the full order key, so each range is a
   contiguous, equally sized slice of the global order (the key is unique, so
   no value can make a range uneven);
2. compute running values inside each range (per user, or globally);
3. total each range (per user, or globally), turn the totals into exclusive
   prefix offsets with a window over ranges, and add them back.

The offsets table has one row per range (global) or per (range, user) pair, so
a user holding a third of all orders contributes one row per range rather than
one task holding all of its orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import amount_from_cents
from ordertide.operators.metrics import with_revenue

ORDER_KEYS = ["event_ts", "kafka_partition", "kafka_offset"]
_UNBOUNDED = Window.unboundedPreceding


def ranged(orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """Orders with ``_range``: the index of their slice of the global order.

    Range bounds are sampled from the data, so a recomputation after a shuffle
    could draw other bounds; the result is therefore checkpointed to the
    session's checkpoint folder, and every later branch reads the same ranges.
    """
    if "_range" in orders.columns:
        return orders
    n = ranges or int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (orders.repartitionByRange(n, *ORDER_KEYS)
            .withColumn("_range", F.spark_partition_id())
            .checkpoint(eager=True))


def running_user_orders(orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``user_order_no``: the user's number of orders up to and including this one."""
    ranged_orders = ranged(orders, ranges)
    local_w = (Window.partitionBy("_range", "user_id").orderBy(*ORDER_KEYS)
               .rowsBetween(_UNBOUNDED, Window.currentRow))
    local = ranged_orders.withColumn("_local_no", F.count(F.lit(1)).over(local_w))
    per_range = ranged_orders.groupBy("_range", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    before_w = Window.partitionBy("user_id").orderBy("_range").rowsBetween(_UNBOUNDED, -1)
    offsets = per_range.select(
        "_range", "user_id", F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_before"))
    joined = local.join(offsets, ["_range", "user_id"])
    return joined.withColumn("user_order_no", F.col("_before") + F.col("_local_no")).drop(
        "_local_no", "_before")


def running_totals(orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``order_no``, ``cum_revenue_cents``: global count and exact revenue so far."""
    source = orders if "revenue_cents" in orders.columns else with_revenue(orders)
    ranged_orders = ranged(source, ranges)
    local_w = Window.partitionBy("_range").orderBy(*ORDER_KEYS).rowsBetween(_UNBOUNDED, Window.currentRow)
    local = ranged_orders.withColumns({
        "_local_no": F.count(F.lit(1)).over(local_w),
        "_local_cents": F.sum("revenue_cents").over(local_w),
    })
    per_range = ranged_orders.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue_cents").alias("_c"))
    # One row per range: a window without partitioning is cheap here.
    before_w = Window.orderBy("_range").rowsBetween(_UNBOUNDED, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_before_n"),
        F.coalesce(F.sum("_c").over(before_w), F.lit(0)).alias("_before_c"),
    )
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.withColumns({
        "order_no": F.col("_before_n") + F.col("_local_no"),
        "cum_revenue_cents": F.col("_before_c") + F.col("_local_cents"),
    }).drop("_local_no", "_local_cents", "_before_n", "_before_c")


def running_totals_rows(orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """Position, ``order_no``, ``cum_revenue`` and unrounded ``cum_avg`` per order."""
    totals = running_totals(with_revenue(orders).select(*ORDER_KEYS, "revenue_cents"), ranges)
    return totals.select(
        "kafka_partition", "kafka_offset", "order_no",
        amount_from_cents("cum_revenue_cents").alias("cum_revenue"),
        (F.col("cum_revenue_cents").cast("double") / (F.col("order_no").cast("double") * 100.0))
        .alias("cum_avg"),
    )


def order_line() -> Column:
    """The log text of one order, from its columns and the user's running count."""
    return F.format_string(
        "%s: %d of %s, revenue %.2f, order no. %d of %s",
        F.col("order_id"), F.col("quantity"), F.col("product"),
        amount_from_cents("revenue_cents"), F.col("user_order_no"), F.col("user_id"),
    )


def order_log(orders: DataFrame, ranges: int | None = None) -> DataFrame:
    """One log line per order: id, product, quantity, revenue and running counts."""
    logged = with_revenue(orders).select(*ORDER_KEYS, "order_id", "user_id", "product", "quantity", "revenue_cents")
    numbered = running_user_orders(running_totals(ranged(logged, ranges)))
    return numbered.select(
        "kafka_partition", "kafka_offset", "order_id", "product", "quantity",
        amount_from_cents("revenue_cents").alias("revenue"),
        "user_order_no", "order_no", order_line().alias("line"),
    )
