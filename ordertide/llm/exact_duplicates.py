"""Exact duplicates: counting quotient filters find repeated fingerprints, bytes confirm them.

Every partition builds a counting quotient filter over the 64-bit fingerprints of
its texts.  The filters keep whole fingerprints (quotient and remainder), so they
merge without loss.  Only texts whose merged count is above one are compared byte
by byte; all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILTER_SCHEMA = "block int, quotients binary, run_lengths binary, remainders binary, counts binary"


class QuotientFilter:
    """Counts of 64-bit fingerprints, as runs of sorted remainders per quotient.

    The upper 32 bits are the quotient, the lower 32 bits the remainder.
    """

    def __init__(self, quotients, run_lengths, remainders, counts):
        self.quotients, self.run_lengths, self.remainders, self.counts = quotients, run_lengths, remainders, counts

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        totals = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
        distinct = ordered[first]
        quotients, run_lengths = np.unique((distinct >> np.uint64(32)).astype(np.uint32), return_counts=True)
        return cls(quotients, run_lengths.astype(np.uint32), distinct.astype(np.uint32), totals.astype(np.int64))

    def fingerprints(self) -> np.ndarray:
        return np.repeat(self.quotients, self.run_lengths).astype(np.uint64) << np.uint64(32) | self.remainders

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.build(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def row(self) -> list[bytes]:
        return [x.tobytes() for x in (self.quotients, self.run_lengths, self.remainders, self.counts)]

    @classmethod
    def from_row(cls, quotients, run_lengths, remainders, counts) -> QuotientFilter:
        return cls(*(np.frombuffer(x, np.uint32) for x in (quotients, run_lengths, remainders)), np.frombuffer(counts, np.int64))


def repeated_fingerprints(fingerprints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """The values of a bigint column that occur more than once, each once, with their count.

    Nulls are ignored.  Filters are cut into blocks by quotient range, one block
    per shuffle partition, so a merge task holds one range of all filters.
    """
    blocks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches if b.num_rows]
        if not parts:
            return
        values = np.concatenate(parts)
        block = ((values >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = []
        for i in np.flatnonzero(np.diff(bounds)):
            own = values[order[bounds[i]:bounds[i + 1]]]
            rows.append([int(i), *QuotientFilter.build(own, np.ones(len(own), np.int64)).row()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(zip(*rows))],
            names=["block", "quotients", "run_lengths", "remainders", "counts"],
        )

    def merge(table: pa.Table) -> pa.Table:
        columns = [table.column(k).to_pylist() for k in ("quotients", "run_lengths", "remainders", "counts")]
        merged = QuotientFilter.merge([QuotientFilter.from_row(*row) for row in zip(*columns)])
        many = merged.counts > 1
        return pa.table({"fingerprint": merged.fingerprints()[many].view(np.int64), "copies": merged.counts[many]})

    filters = fingerprints.select(F.col(column).cast("bigint")).na.drop().mapInArrow(build, _FILTER_SCHEMA)
    return filters.groupBy("block").applyInArrow(merge, "fingerprint bigint, copies bigint")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the copy that stays: the one with the largest id among identical texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row.  A null text counts as empty, and empty texts are copies of each other.
    Rows that share an id as well as a text all stay and count towards the group.
    A null id never stays while a copy has an id.  An empty table gives no rows.

    A large group of copies costs little: each task sends a text on once per
    distinct text, and the joins carry fingerprints or can be split by Spark.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")
    ).withColumn("fingerprint", F.xxhash64("body"))
    keyed = texts.select("doc_id", "fingerprint", F.sha2("body", 256).alias("text_sha256"))
    repeated = repeated_fingerprints(texts.select("fingerprint")).select("fingerprint")
    groups = (
        texts.join(repeated, "fingerprint")
        .groupBy("body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return keyed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
