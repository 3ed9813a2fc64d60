"""JSON documents for dashboards and HTTP-style exports.

A keyed export is one JSON object with a member per key.  Members are rendered
next to the data (one ``to_json`` per key), grouped into fragments per hash
bucket, and only the fragments meet in the final row, so no task ever gathers
the raw keyed rows.  The document itself is one value by definition: its size
grows with the number of keys, which is why exports are meant for bounded key
sets (products, recent minutes) or for sinks that accept one large document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.timekeys import iso_text

# Members are gathered in this many fragments before the final concatenation.
FRAGMENTS = 64


def keyed_json(spark: SparkSession, rows: DataFrame, key_col: str, value: Column) -> DataFrame:
    """One row, ``doc``: a JSON object mapping each ``key_col`` text to ``value``.

    Empty input gives ``{}``.
    """
    member = F.regexp_replace(
        F.to_json(F.create_map(F.col(key_col).cast("string"), value)), r"^\{|\}$", "")
    fragments = (
        rows.select(member.alias("member"), F.pmod(F.hash(F.col(key_col)), F.lit(FRAGMENTS)).alias("b"))
        .groupBy("b")
        .agg(F.concat_ws(",", F.collect_list("member")).alias("fragment"))
    )
    joined = fragments.agg(F.concat_ws(",", F.collect_list("fragment")).alias("body"))
    return joined.select(F.concat(F.lit("{"), F.coalesce("body", F.lit("")), F.lit("}")).alias("doc"))


def summary_json(summary: DataFrame) -> DataFrame:
    """One row, ``doc``: total orders, revenue, average and ISO read time as JSON."""
    return summary.select(
        F.to_json(F.struct(
            F.col("total_orders"),
            F.col("total_revenue"),
            F.col("avg_order_value"),
            iso_text("as_of").alias("timestamp"),
        )).alias("doc"))
