"""Repeated passages: windows of words that also occur in an earlier document.

Tasks compute the Rabin-Karp hash of every window of a fixed number of words.
Spark deals the hashes out by range, so that all occurrences of a window meet, and
the smallest document id that holds a window is found.  Windows of later documents
merge into maximal intervals of words to remove.

There is about one window per word, so windows travel in packed blocks of some ten
bytes each instead of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrow_text import NOT_SPACE, SpanHashes, int64_column, joined_spans, list_array, text_slices, word_spans

# Windows that a task gathers before it sends them on.
BLOCK_WINDOWS = 2_000_000


def _pack_places(ids: np.ndarray, positions: np.ndarray) -> bytes:
    """Sorted (document, word position) pairs, as compressed differences."""
    steps = np.concatenate([np.diff(ids, prepend=0), np.diff(positions, prepend=0)])
    planes = steps.astype("<i8").view(np.uint8).reshape(-1, 8).T  # equal bytes side by side
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    ids, positions = np.ascontiguousarray(planes.T).view("<i8").reshape(2, -1)
    return np.cumsum(ids), np.cumsum(positions)


def _later_than_first(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True where the same hash also occurs with a smaller document id."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    smallest = np.minimum.reduceat(ids[order], np.flatnonzero(first))
    later = np.empty(len(hashes), bool)
    later[order] = ids[order] > smallest[np.cumsum(first) - 1]
    return later


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Maximal intervals of words that repeat a passage of a document with a smaller id.

    A word is a run of anything but white space (space, \\t to \\r).  Every window of
    ``window`` successive words whose words also start somewhere in a document with a
    smaller id is covered.  Returns ``doc_id, intervals``, an ordered array of
    ``(start, end)`` word positions, for documents with at least one.

    A null text has no words; a text shorter than the window has no windows; rows
    without an id are not compared; rows that share an id count as one document.
    """
    # Ranges of hashes, and groups of documents; each range sends one block to each group.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = 2 * groups

    def blocks(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, ids, positions = (np.concatenate(x) for x in zip(*held))
        # A window that repeats within the block is settled here; only its first document is sent on.
        later = _later_than_first(hashes, ids)
        shard = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        shard[later] = ids[later] % shards
        place = np.lexsort((positions, ids, later, shard))
        key = (shard * 2 + later)[place]
        bounds = np.searchsorted(key, np.arange(2 * shards + 1))
        rows = []
        for i in np.flatnonzero(np.diff(bounds)):
            own = place[bounds[i]:bounds[i + 1]]
            rows.append((i // 2, b"" if i % 2 else hashes[own].tobytes(), _pack_places(ids[own], positions[own])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
            names=["shard", "hashes", "places"],
        )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for part, data, offsets in text_slices(batches, "body"):
            starts, ends, first = word_spans(data, offsets, NOT_SPACE)
            if len(starts) < window:
                continue
            sizes = np.diff(first)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.flatnonzero(row[:len(row) - window + 1] == row[window - 1:])
            hashes = SpanHashes(SpanHashes(data).of(starts, ends)).of(at, at + window)
            held.append((hashes, int64_column(part, "doc_id")[row[at]], at - first[row[at]]))
            count += len(at)
            if count >= BLOCK_WINDOWS:
                yield from blocks(held)
                held, count = [], 0
        if count:
            yield from blocks(held)

    def repeats(table: pa.Table) -> pa.Table:
        hashes, ids, positions, known = [], [], [], []
        for packed, places in zip(table.column("hashes").to_pylist(), table.column("places").to_pylist()):
            own_ids, own_positions = _unpack_places(places)
            ids.append(own_ids)
            positions.append(own_positions)
            hashes.append(np.frombuffer(packed, np.uint64) if packed else np.zeros(len(own_ids), np.uint64))
            known.append(np.full(len(own_ids), not packed))
        hashes, ids, positions, known = map(np.concatenate, (hashes, ids, positions, known))
        open_ = np.flatnonzero(~known)
        known[open_] = _later_than_first(hashes[open_], ids[open_])
        order = np.flatnonzero(known)
        order = order[np.lexsort((positions[order], ids[order]))]
        group = ids[order] % groups
        order, group = order[np.argsort(group, kind="stable")], np.sort(group)
        bounds = np.flatnonzero(np.diff(group, prepend=-1, append=groups))
        packed = [_pack_places(ids[order[a:b]], positions[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"shard": pa.array(group[bounds[:-1]], pa.int32()), "places": pa.array(packed, pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        ids, positions = map(np.concatenate, zip(*map(_unpack_places, table.column("places").to_pylist())))
        order = np.lexsort((positions, ids))
        ids, positions = ids[order], positions[order]
        new_doc = np.diff(ids, prepend=ids[0] - 1) != 0
        opens = new_doc | (np.diff(positions, prepend=0) > window)
        at = np.flatnonzero(opens)
        closes = positions[np.append(at[1:], len(ids)) - 1] + window
        spans = pa.StructArray.from_arrays([pa.array(positions[at]), pa.array(closes)], ["start", "end"])
        own = ids[at]
        docs_at = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
        return pa.table({
            "doc_id": own[docs_at],
            "intervals": list_array(spans, np.diff(np.append(docs_at, len(own)))),
        })

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("body"))
    return (
        texts.where("doc_id is not null and body is not null")
        .mapInArrow(windows, "shard int, hashes binary, places binary")
        .groupBy("shard").applyInArrow(repeats, "shard int, places binary")
        .groupBy("shard").applyInArrow(merge, "doc_id bigint, intervals array<struct<start:bigint,end:bigint>>")
    )


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Every document with its repeated passages removed.

    Returns ``doc_id, n_words, n_removed, kept``, one row per input row; ``kept``
    holds the remaining words joined by one space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            starts, ends, first = word_spans(data, offsets, NOT_SPACE)
            keep = np.ones(len(starts), bool)
            for i, spans in enumerate(part.column(part.schema.get_field_index("intervals")).to_pylist()):
                for span in spans or ():
                    keep[first[i] + span["start"]:min(first[i] + span["end"], first[i + 1])] = False
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            kept = np.bincount(row[keep], minlength=part.num_rows)
            texts = joined_spans(data, starts[keep], ends[keep], kept, 32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(first)), pa.array(np.diff(first) - kept), texts],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("body"))
    found = repeated_passages(docs, id_col, text_col, window)
    return texts.join(found, "doc_id", "left").select("doc_id", "body", "intervals").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
