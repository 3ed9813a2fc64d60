"""A durable keyed store that stays readable while a streaming aggregation runs.

An update-mode aggregation emits, per micro-batch, the keys that changed with
their new values.  :class:`KeyedStore` writes them under ``data/batch_id=N``
(overwriting a partly written earlier attempt of the same batch) and then
records ``N`` in a small ``commits`` table.  Readers take, per key, the value of
the latest committed batch, so they never see part of a batch, and a batch that
is written again after a failure changes nothing.  :meth:`KeyedStore.compact`
folds committed batches into a ``base`` snapshot that readers start from.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Trigger that consumes what has landed and stops.
DRAIN = {"availableNow": True}

_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
])


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet, and not for another reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def pass_over(batch: DataFrame) -> None:
    """Run a replayed micro-batch whose results are stored already, without using its rows.

    Operators with state must see every micro-batch, or the query fails.
    """
    batch.write.format("noop").mode("overwrite").save()


class KeyedStore:
    """Latest value per key over committed micro-batches."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], values: list[str],
                 schema: T.StructType | str | None = None, compact_every: int | None = 600):
        self.spark = spark
        # Committed batches between compactions; None or 0 leaves compaction to the caller.
        self.compact_every = compact_every
        self.schema = schema
        self.path = path.rstrip("/")
        self.keys = keys
        self.values = values

    def _commits_path(self) -> str:
        return posixpath.join(self.path, "commits")

    def _data_path(self) -> str:
        return posixpath.join(self.path, "data")

    def _base_path(self) -> str:
        return posixpath.join(self.path, "base")

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path()).distinct()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def is_committed(self, batch_id: int, kind: str = "batch") -> bool:
        found = self.commits().filter((F.col("batch_id") == batch_id) & (F.col("kind") == kind))
        return not found.isEmpty()

    def _commit(self, batch_id: int, kind: str) -> None:
        row = self.spark.createDataFrame([(batch_id, kind)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._commits_path())

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of changed keys; a complete batch is skipped."""
        if self.is_committed(batch_id):
            pass_over(changed)
            return
        changed.select(*self.keys, *self.values).write.mode("overwrite").parquet(
            posixpath.join(self._data_path(), f"batch_id={batch_id}"))
        self._commit(batch_id, "batch")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact()

    def last_committed(self) -> int | None:
        """The latest committed batch, or none."""
        return self.commits().filter(F.col("kind") == "batch").agg(F.max("batch_id")).first()[0]

    def read(self, upto: int | None = None) -> DataFrame:
        """Value per key as of the latest committed batch, or as of batch ``upto``.

        Committed batch folders are opened by explicit path, so a batch being
        written (or rewritten after a failure) is never listed by a reader.
        """
        commits = self.commits() if upto is None else self.commits().filter(F.col("batch_id") <= upto)
        base_id = commits.filter(F.col("kind") == "base").agg(F.max("batch_id")).first()[0]
        committed = commits.filter(F.col("kind") == "batch").select("batch_id").distinct()
        if base_id is not None:
            committed = committed.filter(F.col("batch_id") > base_id)
        batch_ids = sorted(row.batch_id for row in committed.collect())
        schema = None
        parts = []
        if base_id is not None:
            base = self.spark.read.parquet(posixpath.join(self._base_path(), f"upto={base_id}"))
            parts.append(base.withColumn("batch_id", F.lit(base_id).cast("bigint")))
            schema = base.schema
        if batch_ids:
            paths = [posixpath.join(self._data_path(), f"batch_id={b}") for b in batch_ids]
            data = self.spark.read.option("basePath", self._data_path()).parquet(*paths)
            data = data.withColumn("batch_id", F.col("batch_id").cast("bigint"))
            parts.append(data.select(*self.keys, *self.values, "batch_id"))
            schema = schema or data.select(*self.keys, *self.values).schema
        if not parts:
            if self.schema is None:
                raise ValueError("empty store and no schema given")
            # With the limit, Spark knows before it runs a join that this side has no rows, and leaves the join out.
            return self.spark.createDataFrame([], self.schema).select(*self.keys, *self.values).limit(0)
        rows = parts[0].select(*self.keys, *self.values, "batch_id")
        for part in parts[1:]:
            rows = rows.unionByName(part.select(*self.keys, *self.values, "batch_id"))
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[v].alias(v) for v in self.values])

    def compact(self) -> int | None:
        """Fold every committed batch into a base snapshot; reads are unchanged."""
        upto = self.last_committed()
        if upto is None or self.is_committed(upto, "base"):
            return upto
        snapshot = self.read()
        snapshot.write.mode("overwrite").parquet(posixpath.join(self._base_path(), f"upto={upto}"))
        self._commit(upto, "base")
        return upto
