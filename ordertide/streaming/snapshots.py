"""Live outputs computed from one snapshot of the metrics, and switched in one step.

The metric store numbers its committed micro-batches and never changes them, so the metrics
as of one batch can be read at any time.  A *version* holds these metrics together with
everything computed from them: four JSON documents, the report and the dashboard's data.  It is
written to a folder of its own; then one small record makes it current.  Readers open the
current version by its number, so they never see half of a table or two versions at once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.money import amount_from_cents, avg_amount_half_up
from ordertide.operators import exports, reports
from ordertide.operators import metrics as m
from ordertide.streaming.jobs import metrics_store
from ordertide.streaming.store import is_missing

_VERSIONS = "version long, as_of timestamp"


def _grain(metrics: DataFrame, grain: str, key: str) -> DataFrame:
    return metrics.filter(F.col("grain") == grain).select(F.col("group_key").alias(key), "orders", "revenue_cents")


def summary_document(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Order count, revenue and average of all orders as one JSON document."""
    return exports.summary_json(metrics.filter(F.col("grain") == "global").select(
        F.col("orders").alias("total_orders"), amount_from_cents("revenue_cents").alias("total_revenue"),
        avg_amount_half_up("revenue_cents", "orders").alias("avg_order_value"), F.lit(as_of).cast("timestamp").alias("as_of")))


def users_document(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Orders per user as one JSON document."""
    return exports.keyed_json(metrics.sparkSession, _grain(metrics, "user", "user_id"), "user_id", F.col("orders"))


def products_document(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Orders and revenue per product as one JSON document."""
    rows = m.product_rows(_grain(metrics, "product", "product"))
    return exports.keyed_json(metrics.sparkSession, rows, "product", F.struct("orders", "revenue"))


def throughput_document(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Orders in the fifteen latest busy minutes as one JSON document."""
    rows = _grain(metrics, "minute", "minute").orderBy(F.desc("minute")).limit(15)
    return exports.keyed_json(metrics.sparkSession, rows, "minute", F.col("orders"))


def report(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Order count, revenue, average and the three products with the highest revenue."""
    return reports.metrics_report(_grain(metrics, "product", "product"), 3)


def dashboard(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """The dashboard's panels."""
    return reports.dashboard_from_metrics(metrics)


OUTPUTS: dict[str, Callable[[DataFrame, datetime], DataFrame]] = {
    "summary_json": summary_document, "users_json": users_document, "products_json": products_document,
    "throughput_json": throughput_document, "report": report, "dashboard": dashboard,
}


class LiveOutputs:
    """Versions of the outputs of one live metrics job, kept in its folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.out_dir, *parts)

    def _rows(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def current(self) -> int | None:
        """The version that readers see, or none before the first one."""
        return self._rows("versions", _VERSIONS).agg(F.max("version")).first()[0]

    def refresh(self) -> int | None:
        """Make a version of the metrics as last committed, if there is none yet; returns the current one."""
        store = metrics_store(self.spark, self.out_dir)
        version, current = store.last_committed(), self.current()
        if version is None or version == current:
            return current
        folder, as_of = self._path("outputs", f"version={version}"), datetime.now().astimezone()
        m.with_global_row(self.spark, store.read(version)).write.mode("overwrite").parquet(f"{folder}/metrics")
        metrics = self.spark.read.parquet(f"{folder}/metrics")
        for name, output in OUTPUTS.items():
            output(metrics, as_of).write.mode("overwrite").parquet(f"{folder}/{name}")
        row = self.spark.createDataFrame([(version, as_of)], _VERSIONS)
        row.coalesce(1).write.mode("append").parquet(self._path("versions"))
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """One output (a key of ``OUTPUTS``, or ``metrics``) of the current or of a given version."""
        version = self.current() if version is None else version
        if version is None:
            raise LookupError("no live outputs yet")
        return self.spark.read.parquet(self._path("outputs", f"version={version}", name))

    def write_report(self) -> bool:
        """Append the current version's report to the table ``reports``, once for each version."""
        version = self.current()
        if version is None or not self._rows("reports", "version long").filter(F.col("version") == version).isEmpty():
            return False
        self.read("report", version).withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(self._path("reports"))
        return True

    def start(self, refresh_every: str = "5 seconds", report_every: str = "20 seconds") -> list[StreamingQuery]:
        """Refresh the outputs and write reports on their own cadences, until the queries are stopped."""
        def on_timer(name: str, every: str, act: Callable[[], object]) -> StreamingQuery:
            ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
            return (ticks.writeStream.foreachBatch(lambda _, batch_id: act() and None)
                    .option("checkpointLocation", self._path("_checkpoints", name)).trigger(processingTime=every).start())

        return [on_timer("refresh", refresh_every, self.refresh), on_timer("reports", report_every, self.write_report)]
