"""Array helpers for text that arrives in Arrow batches.

Words, lines and windows are byte spans of one UTF-8 buffer.  A polynomial prefix
sum over the buffer gives the hash of any span in constant time, so a batch is
hashed with a handful of array passes and no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers have an inverse modulo 2**64, which moves a span's hash to position 0.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Spans of different lengths never share a hash by their bytes alone.
_LENGTH = np.uint64(0xD6E8FEB86659FD93)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

# Bytes of text that one array pass works on; temporary arrays take about 60 times as much.
SLICE_BYTES = 1 << 19


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


class SpanHashes:
    """Rabin-Karp hashes of any span of a sequence of bytes or 64-bit values."""

    def __init__(self, values: np.ndarray):
        terms = (values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power_table(_INVERSE, len(self._sums))
        raw = (self._sums[ends] - self._sums[starts]) * back[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _LENGTH)

    def words(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Prefix sums of spans of one size, a row each, for ``substrings``."""
        at = starts[:, None] + np.arange(size + 1)
        return (self._sums[at] - self._sums[starts][:, None]) * _power_table(_INVERSE, len(self._sums))[starts][:, None]

    @staticmethod
    def substrings(words: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Hashes of the parts of each word that start at ``begin`` to ``end - 1`` and stop at ``end``."""
        raw = (words[:, end:end + 1] - words[:, begin:end]) * _power_table(_INVERSE, end)[begin:end]
        return mix(raw + np.arange(end - begin, 0, -1).astype(np.uint64) * _LENGTH)


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches so that each part holds about ``limit`` bytes of text.

    Yields the part, its text as one byte array, and the rows' offsets in it.  A
    null text counts as empty.  A row is never split, so a part may hold one
    longer text alone.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "")
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // limit
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=np.iinfo(np.int64).max)) if len(part) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            piece = column.slice(a, b - a).cast(pa.large_string())
            offsets = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset:piece.offset + len(piece) + 1]
            body = piece.buffers()[2]
            data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
            yield batch.slice(a, b - a), data, offsets - offsets[0]


def byte_class(pattern: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern, np.uint8)] = True
    return table


# White space as the passage and line operators see it: space and the controls \t to \r.
SPACE = byte_class(b" \t\n\x0b\x0c\r")
NOT_SPACE = ~SPACE
# Bytes of a normalised word: digits, letters and everything outside ASCII.
WORD = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
# Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of class ``inside``, never across two rows.

    Returns the runs' starts and ends and, for each row, the index of its first
    run (with one more entry for the end).
    """
    flags = np.zeros(len(data) + 2, bool)
    flags[1:-1] = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(flags[1:-1] & (~flags[:-2] | first[:-1]))
    ends = np.flatnonzero(flags[1:-1] & (~flags[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def int64_column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False).astype(np.int64)


def list_array(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows take ``counts`` successive values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def joined_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, separator: int) -> pa.Array:
    """One string per row: its ``counts`` successive spans, joined by one separator byte."""
    gaps = np.ones(len(starts), np.int64)
    gaps[np.cumsum(counts)[counts > 0] - 1] = 0
    sizes = ends - starts + gaps
    at = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)
    out = np.append(data, np.uint8(separator))[source]
    out[(at[1:] - 1)[gaps > 0]] = separator
    offsets = at[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes()))
