"""Benchmark contamination: documents that contain passages of evaluation items.

A set join with a prefix filter.  Every item is cut into windows of words.  A
document can only contain a window if it contains the window's rarest word, so only
that word is joined; positions and lengths then rule out windows that would leave the
text, and the remaining places are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Windows that are broadcast at once (some 100 bytes each); more take further passes over the documents.
BLOCK_WINDOWS = 100_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; null text has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _NOT_WORD), "")


def _lower_words(text: str) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower()), _NOT_WORD), "")


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``window, items``: each distinct window of words with the ids of its items, as strings.

    An item with fewer words is one window; an item without words or id has none.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), _lower_words(text_col).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.where("item_id is not null and size(words) > 0")
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, version, start, end, items`` of every place where a document contains a window."""
    # An outer explode, because Spark would otherwise split every text twice to filter empty ones.
    words = texts.select("doc_id", "version", _lower_words("body").alias("words"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    frequency = (
        words.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )
    # A window with a word that no document has cannot occur.
    rarest = (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(frequency, "word", "left")
        .groupBy("window").agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rare"),
            F.first("items").alias("items"),
        )
        .where("rare.n > 0").select("window", "items", "rare.word", "rare.offset")
    )
    start = F.col("position") - F.col("offset")
    size = F.size("window")
    return (
        words.select("doc_id", "version", "words", F.posexplode_outer("words").alias("position", "word"))
        .join(F.broadcast(rarest), "word")
        .where((start >= 0) & (start + size <= F.size("words")))
        .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
        .select("doc_id", "version", start.alias("start"), (start + size).alias("end"), "items")
    )


def _covered(spans: str) -> Column:
    """Number of positions inside at least one of the sorted (start, end) spans."""
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        spans, zero,
        lambda seen, s: F.struct(
            F.greatest(seen["upto"], s["end"]).alias("upto"),
            (seen["total"] + F.greatest(s["end"] - F.greatest(seen["upto"], s["start"]), F.lit(0))).alias("total"),
        ),
        lambda seen: seen["total"],
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """For every document, the words that lie inside passages of benchmark items.

    A word is hit if it belongs to an occurrence of any window of ``window``
    successive words of an item.  Returns ``doc_id, n_words, n_hit, items, spans``, one
    row per input row: ``items`` are the ids of the items found, sorted as strings, and
    ``spans`` the word positions of the windows found.

    Null and empty texts have no words.  Documents without an id are not compared.
    Rows that share an id are judged each by its own text.
    The benchmark's windows are broadcast in blocks of bounded size, one pass over the
    documents for each block.
    """
    # The text's hash tells rows apart that share an id.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("version"))
    windows = item_windows(benchmark, item_id_col, item_text_col, window).checkpoint()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = reduce(DataFrame.union, (
        _occurrences(texts.where("doc_id is not null"), windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i))
        for i in range(blocks)
    ))
    hits = found.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    sizes = texts.select("doc_id", "version", F.size(_words("body")).cast("bigint").alias("n_words"))
    return sizes.join(hits, ["doc_id", "version"], "left").select(
        "doc_id", "n_words",
        F.coalesce(_covered("spans"), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
