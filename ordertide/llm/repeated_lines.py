"""Repeated lines: boilerplate that many documents share stays in one document only.

Line hashes are range-partitioned and sorted by document and position.  Each task
streams over its range, finds the lines that enough documents share, and names the
places to drop.  The result per document is a compressed bitmap of the lines to
keep, so texts take no part in the search.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.arrow_text import LOWER, NOT_SPACE, SpanHashes, int64_column, joined_spans, text_slices

_LINE_SCHEMA = "line bigint, doc_id bigint, position int"


def _line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of every line, and each row's number of lines (one for an empty text)."""
    breaks = np.flatnonzero(data == 10)
    row_of = np.searchsorted(offsets, breaks, side="right") - 1
    counts = np.bincount(row_of, minlength=len(offsets) - 1) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    return starts, ends, counts


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``line, doc_id, position`` of every line of at least ``min_chars`` characters.

    A line is hashed without white space at its ends and with A-Z in lower case.
    ``docs`` holds ``doc_id`` and ``body``.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            starts, ends, counts = _line_spans(data, offsets)
            solid = np.flatnonzero(NOT_SPACE[data])
            low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
            row = np.repeat(np.arange(part.num_rows), counts)
            position = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            some = np.flatnonzero(high > low)
            starts, ends = solid[low[some]], solid[high[some] - 1] + 1
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long_enough = chars[ends] - chars[starts] >= min_chars
            starts, ends, some = starts[long_enough], ends[long_enough], some[long_enough]
            line = SpanHashes(LOWER[data]).of(starts, ends).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line), pa.array(int64_column(part, "doc_id")[row[some]]), pa.array(position[some], pa.int32())],
                names=["line", "doc_id", "position"],
            )

    return docs.where("doc_id is not null and body is not null").mapInArrow(hashes, _LINE_SCHEMA)


def _runs(values: np.ndarray) -> np.ndarray:
    """Index of the first row of every run of equal values, then the number of rows."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a sorted range where the line changes: each part holds whole lines of this range."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        rows = tuple(int64_column(batch, c) for c in ("line", "doc_id", "position"))
        if not len(rows[0]):
            continue
        last = _runs(rows[0])[-2]
        if held and rows[0][0] != held[0][0][-1]:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        if last:
            held.append(tuple(x[:last] for x in rows))
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        held.append(tuple(x[last:] for x in rows))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _document_counts(line: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every line's rows and its number of different documents."""
    bounds = _runs(line)
    changes = np.concatenate([[0], np.cumsum((np.diff(doc) != 0) | (np.diff(line) != 0)), [0]])
    return bounds, changes[bounds[1:] - 1] - changes[bounds[:-1]] + 1


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Which lines each document keeps, as ``doc_id, keep``, for documents that lose some.

    Lines of at least ``min_chars`` characters that ``min_docs`` or more documents
    share are dropped everywhere except in the document with the largest id.
    ``keep`` is a zlib-compressed bitmap with one bit per line; lines beyond its end
    stay (see ``without_repeated_lines``).

    Rows without an id or text are not compared; rows that share an id count as one
    document.  A very frequent line fills several ranges, each in a task of its own.
    The ranges are checkpointed, because two passes need the same bounds: the first
    adds up the lines at the edges of ranges, at most two per range.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("body"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        line_hashes(texts, min_chars)
        .repartitionByRange(ranges, "line", F.desc("doc_id"))
        .sortWithinPartitions("line", F.desc("doc_id"), "position")
        .checkpoint()
    )

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for line, doc, _ in _line_runs(batches):
            bounds, docs_of = _document_counts(line, doc)
            ends = [(int(line[bounds[i]]), int(docs_of[i]), int(doc[bounds[i]])) for i in (0, -2 + len(bounds))]
            first, last = first or ends[0], ends[1]
        rows = sorted({first, last}) if first else []
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["line", "docs", "largest"]
        )

    spilled = {
        r.line: (r.docs, r.largest)
        for r in ranged.mapInArrow(edges, "line bigint, docs bigint, largest bigint")
        .groupBy("line").agg(F.sum("docs").alias("docs"), F.max("largest").alias("largest")).collect()
    }

    def drops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line, doc, position in _line_runs(batches):
            bounds, docs_of = _document_counts(line, doc)
            largest = doc[bounds[:-1]].copy()
            for i in {0, len(largest) - 1}:
                docs_of[i], largest[i] = spilled.get(int(line[bounds[i]]), (docs_of[i], largest[i]))
            sizes = np.diff(bounds)
            dropped = np.repeat(docs_of >= min_docs, sizes) & (doc != np.repeat(largest, sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[dropped]), pa.array(position[dropped])], names=["doc_id", "position"]
            )

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for positions in batch.column(1):
                at = positions.values.to_numpy()
                keep = np.ones((at.max() // 8 + 1) * 8, bool)
                keep[at] = False
                packed.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "keep"])

    return (
        ranged.mapInArrow(drops, "doc_id bigint, position bigint")
        .groupBy("doc_id").agg(F.collect_list("position").alias("positions"))
        .mapInArrow(bitmaps, "doc_id bigint, keep binary")
    )


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every document without the lines that its bitmap drops.

    Returns ``doc_id, n_lines, n_dropped, kept, carried``, one row per input row;
    ``kept`` joins the remaining lines by line breaks, and the struct ``carried`` holds
    the columns named in ``carry``, if any.  A null text is one empty line.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            starts, ends, counts = _line_spans(data, offsets)
            first = np.cumsum(counts) - counts
            keep = np.ones(len(starts), bool)
            for i, bitmap in enumerate(part.column(2).to_pylist()):
                if bitmap is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).astype(bool)
                    own = min(len(bits), counts[i])
                    keep[first[i]:first[i] + own] = bits[:own]
            row = np.repeat(np.arange(part.num_rows), counts)
            kept = np.bincount(row[keep], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), pa.array(counts - kept),
                 joined_spans(data, starts[keep], ends[keep], kept, 10), part.column(3)],
                names=["doc_id", "n_lines", "n_dropped", "kept", "carried"],
            )

    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("body"),
        F.struct(*(carry or (F.lit(None).cast("boolean").alias("nothing"),))).alias("carried"),
    )
    found = repeated_line_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
        T.StructField("kept", T.StringType()), texts.schema["carried"],
    ])
    return texts.join(found, "doc_id", "left").select("doc_id", "body", "keep", "carried").mapInArrow(cut, schema)
