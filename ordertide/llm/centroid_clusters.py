"""Clusters of vectors around centroids, in exact integer arithmetic.

The squared distance of a vector to a centroid is ``|v|² - 2 v·c + |c|²``.  Each
vector keeps its dot products with all centroids in a stored table.  When a
centroid moves, only the components in which it changed are multiplied again, and
their share is added to the stored products.  The products stay exact however often
they are updated, and later rounds, in which few components move, cost little.

Only the centroids and the sums per cluster reach the driver.  A vector never
moves between tasks.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.vectors import list_column, matrix, whole_vectors
from ordertide.session import new_work_dir

_STATE = "vec_id long, parts array<int>, dots array<long>, cluster int, distance long"
_SUMS = "cluster int, n long, sums array<long>"


def _updated(before: np.ndarray, after: np.ndarray):
    """A step that brings stored products from the centroids ``before`` to ``after`` and assigns vectors anew."""
    changes = [(c, np.flatnonzero(row), row[row != 0]) for c, row in enumerate(after - before) if row.any()]
    squares = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = matrix(batch["parts"])
            dots = matrix(batch["dots"]) if "dots" in batch.schema.names else np.zeros((len(parts), len(after)), np.int64)
            for c, at, change in changes:
                dots[:, c] += parts[:, at] @ change
            distances = squares - 2 * dots
            nearest = distances.argmin(axis=1)  # the first of equal minima
            distance = distances[np.arange(len(parts)), nearest] + (parts * parts).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["parts"], list_column(dots), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "parts", "dots", "cluster", "distance"])

    return run


def _cluster_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and component sums of each cluster in this task."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        parts, cluster = matrix(batch["parts"]), batch["cluster"].to_numpy()
        for c in np.unique(cluster):
            mine = parts[cluster == c]
            n, sums = totals.get(int(c), (0, 0))
            totals[int(c)] = n + len(mine), sums + mine.sum(axis=0)
    if totals:
        yield pa.RecordBatch.from_arrays([
            pa.array(list(totals), pa.int32()), pa.array([n for n, _ in totals.values()], pa.int64()),
            list_column(np.array([sums for _, sums in totals.values()]))], names=["cluster", "n", "sums"])


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = state.select("cluster", "parts").mapInArrow(_cluster_sums, _SUMS)
    means = (sums.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
             .groupBy("cluster", "at").agg((F.sum("part") - F.pmod(F.sum("part"), F.sum("n"))).alias("whole"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in means.collect():
        moved[row.cluster, row["at"]] = row.whole // row.n
    return moved


def centroid_clusters(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, vector: str = "embedding", seed: int = 1
) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id`` and ``vector``).

    Components are taken times ``scale`` and rounded down.  The first centroids are
    the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.  Each round
    assigns every vector to its nearest centroid (the smaller number if equal) and
    moves every centroid to the mean of its vectors, rounded down; then vectors are
    assigned once more.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (the distances of its cluster and of all, in
    sum) and ``centroid_sha256``, the digest of the centroid's components.

    Vectors that are null, of another size, or not finite throughout are left out.
    Rows that share an id count as separate vectors; rows without an id are clustered
    too, but become first centroids only if others do not suffice.  With fewer than ``k``
    vectors there are fewer clusters, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, vector, scale, [F.col("vec_id").cast("long").alias("vec_id")], size)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "parts").limit(k).collect()
    centroids = np.array([row.parts for row in first], np.int64).reshape(-1, size)

    folder = new_work_dir(spark, "clusters")
    state, before = rows, np.zeros_like(centroids)
    for step in range(rounds + 1):
        path = posixpath.join(folder, f"round={step}")
        if len(centroids):
            state.mapInArrow(_updated(before, centroids), _STATE).write.parquet(path)
        else:
            spark.createDataFrame([], _STATE).write.parquet(path)
        state = spark.read.schema(_STATE).parquet(path)
        if step < rounds:
            before, centroids = centroids, _moved(state, centroids)

    inertia = {row.cluster: row.inertia for row in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most k rows.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
