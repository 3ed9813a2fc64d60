"""Hard negatives: for an anchor and a similar vector of its label, the closest vectors of other labels.

Scores are exact inner products of whole numbers, found by table lookups in the
manner of the Four Russians.  The dimensions are cut into groups of eight.  For every
anchor and group, a table holds the sums of all 256 subsets of its eight components.  A
candidate is stored as bit planes: one byte for each group and binary digit.  Each
byte picks a subset sum, and shifting and adding the sums of all planes gives the score.

Anchors are taken in blocks of bounded size.  A block is sent to all tasks, which read
the packed candidates once for the positives and once for the negatives, and return only
the best few for each anchor.  Candidates never move, and no pair is stored.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.vectors import matrix, whole_vectors
from ordertide.session import new_work_dir

# Anchors in one block; their tables take 2,048 numbers each for 64 dimensions.
BLOCK_ANCHORS = 8192
# Candidates and anchors that are scored at once.
_ROWS, _COLUMNS = 1024, 256

_PACKED = "vec_id long, label long, parts array<int>, planes binary"
_BEST = "query int, score long, vec_id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_LOWEST = -(1 << 62)  # below every score


def _pack(bits: int):
    """Add ``planes``: the binary digits of eight components a byte, highest digit (the sign) first."""
    shifts = np.arange(bits - 1, -1, -1)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                digits = (matrix(batch["parts"])[:, None, :] >> shifts) & 1
                planes = np.packbits(digits.astype(np.uint8), axis=2, bitorder="little")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([row.tobytes() for row in planes], pa.binary())], names=[*batch.schema.names, "planes"])

    return run


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of all subsets: groups x 256 x anchors."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), np.int64)
    padded[:anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + padded[bit::8][:, None]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows x planes x groups, in bytes) with the anchors of ``tables``."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    looked_up = np.empty_like(total)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group, table in enumerate(tables):
            np.take(table, planes[:, plane, group], axis=0, out=looked_up, mode="clip")
            total += looked_up
        if plane == 0:  # the sign digit weighs negatively
            np.negative(total, out=total)
    return total


class _Best:
    """The first ``k`` candidates of each query, by falling score and then rising id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _LOWEST)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, found: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Candidates (rows) for the given queries (columns) where ``allowed``."""
        last = self.scores[queries, -1]
        row, column = np.nonzero(allowed & (found >= last))
        better = (found[row, column] > last[column]) | (ids[row] < self.ids[queries[column], -1])
        row, column = row[better], column[better]
        if not len(row):
            return
        query, k = queries[column], self.scores.shape[1]
        touched = np.unique(query)
        every = np.concatenate([query, np.repeat(touched, k)])
        score = np.concatenate([found[row, column].astype(np.int64), self.scores[touched].ravel()])
        vec_id = np.concatenate([ids[row], self.ids[touched].ravel()])
        order = np.lexsort([vec_id, -score, every])
        order = order[np.arange(len(order)) - np.searchsorted(every[order], every[order]) < k]
        self.scores[touched], self.ids[touched] = score[order].reshape(-1, k), vec_id[order].reshape(-1, k)

    def rows(self) -> Iterator[pa.RecordBatch]:
        query, place = np.nonzero(self.scores > _LOWEST)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(self.scores[query, place]), pa.array(self.ids[query, place])],
            names=["query", "score", "vec_id"])


def _search(block, queries: int, k: int, offer: Callable) -> Callable:
    """A step that scores all candidates of a task against a block of anchors; ``offer`` passes on those wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = block.value["parts"]
        # No partial sum is larger; where 32 bits suffice, the tables take half the memory.
        small = np.abs(anchors).sum(axis=1).max() * block.value["largest"] < 1 << 30
        parts = [(slice(a, a + _COLUMNS), subset_sums(anchors[a:a + _COLUMNS]).astype(np.int32 if small else np.int64))
                 for a in range(0, len(anchors), _COLUMNS)]
        groups, best = parts[0][1].shape[0], _Best(queries, k)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                rows = batch.slice(start, _ROWS)
                planes = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8).reshape(len(rows), -1, groups)
                ids, labels = rows["vec_id"].to_numpy()[:, None], rows["label"].to_numpy()[:, None]
                for columns, tables in parts:
                    offer(best, block.value, columns, scores(tables, planes), ids, labels)
        yield from best.rows()

    return run


def _offer_positives(best: _Best, block: dict, columns: slice, found: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
    queries = np.arange(len(block["parts"]))[columns]
    best.offer(queries, found, ids[:, 0], (labels == block["label"][columns]) & (ids != block["vec_id"][columns]))


def _offer_negatives(best: _Best, block: dict, columns: slice, found: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
    other, anchors = labels != block["label"][columns], np.arange(len(block["parts"]))[columns]
    places = block["floor"].shape[1]
    for place in range(places):
        fits = (found >= block["floor"][columns, place]) & (found <= block["ceiling"][columns, place])
        best.offer(anchors * places + place, found, ids[:, 0], other & fits)


def _first(found: DataFrame, k: int) -> DataFrame:
    """Merge the tasks' best candidates of each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
    scale: int = 256, vector: str = "embedding", block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Mine hard negatives from ``vectors`` (``vec_id``, ``label`` and ``vector``).

    Components are taken times ``scale`` and rounded down; a score is the inner product
    with the anchor, a higher one comes first, and a smaller ``vec_id`` if equal.  For
    every row where ``anchors`` is true and each of its first ``positives`` other rows of
    the same label, returns the first ``negatives`` rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, and those with a component that is null or
    not finite, take no part.  Vectors shorter than the longest one end in zeros.  Of rows
    that share an id, each is an anchor or candidate of its own, but no positive of
    another.  Pairs without a fitting negative, and tables without an anchor, give no rows.
    """
    spark = vectors.sparkSession
    keep = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), anchors.alias("is_anchor")]
    rows = whole_vectors(vectors.where("vec_id is not null and label is not null"), vector, scale, keep)
    widest = rows.agg(
        F.max(F.size("parts")).alias("size"), F.max(F.array_max("parts")).alias("most"), F.min(F.array_min("parts")).alias("least"),
        F.count_if("is_anchor").alias("anchors"),
    ).first()
    if not widest.anchors:
        return spark.createDataFrame([], _RESULT)

    folder = new_work_dir(spark, "negatives")
    zeros = F.array_repeat(F.lit(0), F.lit(widest["size"]) - F.size("parts"))
    even = rows.select("vec_id", "label", F.concat("parts", zeros).alias("parts"), "is_anchor")
    bits = max(int(widest.most).bit_length(), int(-widest.least - 1).bit_length() if widest.least < 0 else 0) + 1
    even.drop("is_anchor").mapInArrow(_pack(bits), _PACKED).drop("parts").write.parquet(posixpath.join(folder, "candidates"))
    candidates = spark.read.parquet(posixpath.join(folder, "candidates"))
    # One file a block: the record limit bounds what is sent to the tasks.
    (even.where("is_anchor").drop("is_anchor").repartition(int(widest.anchors) // block_anchors + 1)
     .write.option("maxRecordsPerFile", block_anchors).parquet(posixpath.join(folder, "anchors")))

    for file in spark.read.parquet(posixpath.join(folder, "anchors")).inputFiles():
        block = spark.read.parquet(file).toPandas()
        if len(block):
            found = _mine_block(candidates, block, 1 << bits, positives, negatives, low, high)
            found.write.mode("append").parquet(posixpath.join(folder, "found"))
    return spark.read.schema(_RESULT).parquet(posixpath.join(folder, "found"))


def _mine_block(candidates: DataFrame, anchors, largest: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The result rows of one block of anchors."""
    spark = candidates.sparkSession
    n = len(anchors)
    block = {"vec_id": anchors["vec_id"].to_numpy(), "label": anchors["label"].to_numpy(), "largest": largest,
             "parts": np.array(anchors["parts"].tolist(), np.int64)}
    search = _search(spark.sparkContext.broadcast(block), n, positives, _offer_positives)
    first = _first(candidates.mapInArrow(search, _BEST), positives).toPandas()

    # Where an anchor has fewer positives, the empty places accept nothing: floor 1, ceiling 0.
    at = first["query"].to_numpy(), first["rank"].to_numpy() - 1
    positive, score = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
    floor, ceiling = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)
    positive[at], score[at] = first["vec_id"], first["score"]
    floor[at], ceiling[at] = -(-low * score[at] // 100), high * score[at] // 100
    block |= {"floor": floor, "ceiling": ceiling}
    search = _search(spark.sparkContext.broadcast(block), n * positives, negatives, _offer_negatives)
    found = _first(candidates.mapInArrow(search, _BEST), negatives)

    query, place = np.arange(n * positives) // positives, np.arange(n * positives) % positives
    pairs = pa.table({"query": pa.array(np.arange(n * positives, dtype=np.int32)), "anchor_id": block["vec_id"][query],
                      "positive_id": positive[query, place], "positive_score": score[query, place]})
    # The pairs are as bounded as the block itself.
    return found.join(F.broadcast(spark.createDataFrame(pairs)), "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
