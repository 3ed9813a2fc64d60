"""Similar documents: a chosen-path join on the Jaccard similarity of word shingles.

Each run splits the documents into buckets by shingles that a random function picks
from each document; similar documents pick the same ones.  Buckets that are still
large are split again on further shared shingles, small buckets are compared pair by
pair, and independent runs repeat this until the target recall.  All documents that
the pairs found connect are then compared with each other by their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrow_text import LOWER, WORD, SpanHashes, int64_column, list_array, mix, text_slices, word_spans
from ordertide.session import new_work_dir

# Mean number of shingles in a document's sample, from which paths are chosen.
SAMPLE_SIZE = 48
# Mean number of shingles by which two documents are compared, and the bits that mark them.
COMPARED_SIZE, MARK_BITS = 256, 2048
# Buckets up to this size are compared pair by pair, each within one task.
SMALL_BUCKET = 2000
# Near pairs that a task holds before it joins them up.
HELD_PAIRS = 200_000
# Documents of a group that is compared by full shingle sets are dealt into parts of about this size.
GROUP_PART = 500
# Shingles whose holders one matrix product counts.
TOKEN_COLUMNS = 4096
# Up to this many ids of documents with candidates are sent to every task; beyond, they are joined by a shuffle.
BROADCAST_IDS = 5_000_000
# The same for large buckets with the marks of their pivots, about 300 bytes each.
BROADCAST_PIVOTS = 100_000
# Splits for which the first runs give the recall; documents that are split more often take part in further runs.
EXPECTED_DEPTH = 3


def _stored(table: DataFrame) -> DataFrame:
    """The table, written once to the shared work folder and read back."""
    folder = new_work_dir(table.sparkSession, "similar")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _sent_whole(table: DataFrame, limit: int) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``limit`` rows."""
    return F.broadcast(table) if table.count() <= limit else table


def runs_for(recall: float, depth: int = EXPECTED_DEPTH) -> int:
    """Independent runs after which a pair at the threshold is found with the given probability, at ``depth`` splits a run.

    A pair shares one chosen shingle per split on average, so it survives a split
    whose next one succeeds with probability p with probability 1 - exp(-p).
    """
    found = 1.0
    for _ in range(depth):
        found = 1 - math.exp(-found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def _shingle_sets(part, data, offsets, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of every row, in turn, and their number per row.

    A text of fewer words is one shingle; a text without words has none.
    """
    starts, ends, first = word_spans(data, offsets, WORD)
    counts = np.diff(first)
    word = SpanHashes(LOWER[data]).of(starts, ends)
    shingles = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(part.num_rows), shingles)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    hashes = SpanHashes(word).of(at, at + np.minimum(counts, words)[row])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.bincount(row[new], minlength=part.num_rows)


def shingle_samples(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id, set_key, size, sample, marks`` of every document with words.

    ``set_key`` is equal for equal shingle sets.  The sample holds the shingles whose
    random value is below a bound that falls with the set's size, so similar sets have
    similar samples of about ``SAMPLE_SIZE`` shingles.  ``marks`` is a bitmap of a larger
    sample of the same kind, by which the documents of one bucket are compared.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            hashes, sizes = _shingle_sets(part, data, offsets, words)
            row = np.repeat(np.arange(part.num_rows), sizes)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5E7)), dtype=np.uint64)])
            ends = np.cumsum(sizes)
            key = mix(sums[ends] - sums[ends - sizes]).view(np.int64)
            value = (mix(hashes) >> np.uint64(11)) * 2.0**-53
            chosen = value * np.maximum(sizes, 1)[row] < SAMPLE_SIZE
            tokens = pa.array((hashes[chosen] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            marked = value * np.maximum(sizes, 1)[row] < COMPARED_SIZE
            bits = np.zeros((part.num_rows, MARK_BITS), bool)
            bits[row[marked], (hashes[marked] % np.uint64(MARK_BITS)).astype(int)] = True
            marks = pa.array([m.tobytes() for m in np.packbits(bits, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(key), pa.array(sizes, pa.int32()),
                 list_array(tokens, np.bincount(row[chosen], minlength=part.num_rows)), marks],
                names=["doc_id", "set_key", "size", "sample", "marks"],
            ).filter(pa.array(sizes > 0))

    return texts.mapInArrow(sample, "doc_id bigint, set_key bigint, size int, sample array<int>, marks binary")


def _split(members: DataFrame, overlap: float, runs: range = range(0)) -> DataFrame:
    """Extend each document's path by the sampled shingles that a random function of the path picks.

    ``members`` holds ``rep``, ``sample`` and, unless ``runs`` starts new paths, ``path``, ``steps``,
    the number of shingles to add to it, and ``depth``, the number it then has.  Two documents at the threshold pick one common
    shingle a step on average.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rep, sample = int64_column(batch, "rep"), batch.column(batch.schema.get_field_index("sample"))
            sizes = sample.value_lengths().to_numpy(zero_copy_only=False)
            first = np.cumsum(sizes) - sizes
            tokens = sample.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            starts = [mix(np.full(len(rep), r + 1, np.uint64)) for r in runs] or [int64_column(batch, "path").view(np.uint64)]
            depth = np.ones(len(rep), np.int64) if runs else int64_column(batch, "depth")
            for path in starts:
                doc, steps = np.arange(len(rep)), np.ones(len(rep), int) if runs else int64_column(batch, "steps")
                while len(doc):
                    size = sizes[doc]
                    row = np.repeat(np.arange(len(doc)), size)
                    token = np.arange(len(row)) + np.repeat(first[doc] - np.cumsum(size) + size, size)
                    longer = mix(mix(path)[row] ^ tokens[token])
                    chosen = (longer >> np.uint64(11)) * 2.0**-53 * size[row] * overlap < 1
                    path, doc, steps = mix(longer[chosen]), doc[row[chosen]], steps[row[chosen]] - 1
                    done = steps == 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(path[done].view(np.int64)), pa.array(rep[doc[done]]), pa.array(depth[doc[done]])],
                        names=["path", "rep", "depth"],
                    )
                    path, doc, steps = path[~done], doc[~done], steps[~done]

    return members.mapInArrow(split, "path bigint, rep bigint, depth bigint")


def _marks(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index(name))
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, MARK_BITS // 64)


def _alike(sizes: tuple, marks: tuple, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of sets may reach the similarity, and which of them almost surely do.

    The share of the larger set's marks that both have estimates how much of it they
    share.  Sets of up to ``COMPARED_SIZE`` shingles are marked whole, so only bits that
    fall together blur their share; for larger ones the sample's random error is added.
    """
    small, large = np.minimum(*sizes), np.maximum(*sizes)
    ones = np.bitwise_count(np.where((sizes[0] > sizes[1])[:, None], *marks)).sum(1)
    share = np.bitwise_count(marks[0] & marks[1]).sum(1) / ones
    needed = similarity * (1 + small / large) / (1 + similarity)
    error = np.sqrt(needed * (1 - needed).clip(0) / ones * (1 - COMPARED_SIZE / large).clip(0))
    near = (small >= similarity * large) & (share >= needed - 0.02 - 3 * error)
    return near, near & (share >= needed + 0.02 + 2 * error)


def _roots(left: np.ndarray, right: np.ndarray, rows: int) -> np.ndarray:
    """For every row, the first row that the given pairs connect it to."""
    root = np.arange(rows)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _whole_buckets(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by the named column, cut only where its value changes."""
    rest = []  # the last bucket, which may go on in the next batch
    for batch in (b for b in batches if b.num_rows):
        rows = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
        key = int64_column(rows, name)
        whole = int(np.searchsorted(key, key[-1]))
        if whole:
            yield rows.slice(0, whole)
        rest = [rows.slice(whole)]
    yield from rest


def _pairs_in_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """``a, b`` pairs that connect all documents of a bucket that may be similar, from comparing all of its pairs.

    ``members`` holds ``path, side, rep, size, marks``, with about ``SMALL_BUCKET`` rows a path at most.
    Documents of one side are not compared with each other, except for those of side 0.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches, "path"):
            path, side, rep, size = (int64_column(rows, c) for c in ("path", "side", "rep", "size"))
            marks, end = _marks(rows, "marks"), np.searchsorted(path, path, "right")
            found, pairs, at, gap = [(np.zeros(0, int), np.zeros(0, int))], 0, np.arange(len(path)), 1
            while len(at := at[at + gap < end[at]]):
                # Sizes rise within a bucket: once one is too large, so are all later ones.
                at = at[size[at] >= similarity * size[at + gap]]
                now = at[(side[at] == 0) | (side[at] != side[at + gap])]
                near, _ = _alike((size[now], size[now + gap]), (marks[now], marks[now + gap]), similarity)
                found.append((now[near], now[near] + gap))
                pairs += len(found[-1][0])
                if pairs > HELD_PAIRS:
                    # What is connected so far takes one pair a document.
                    root = _roots(*(np.concatenate(x) for x in zip(*found)), len(path))
                    tied = np.flatnonzero(root != np.arange(len(path)))
                    found, pairs = [(tied, root[tied])], 0
                gap += 1
            root = _roots(*(np.concatenate(x) for x in zip(*found)), len(path))
            tied = np.flatnonzero(root != np.arange(len(path)))
            a, b = rep[tied], rep[root[tied]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    dealt = members.select("path", "side", "rep", "size", "marks").repartition("path").sortWithinPartitions("path", "size")
    return dealt.mapInArrow(compare, "a bigint, b bigint")


def _compared_with_pivot(members: DataFrame, similarity: float) -> DataFrame:
    """``path, n, depth, rep, pivot, sample, near, linked``: whether each document may be, or surely is, similar to its pivot."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = int64_column(batch, "size"), int64_column(batch, "pivot_size")
            near, sure = _alike(sizes, (_marks(batch, "marks"), _marks(batch, "pivot_marks")), similarity)
            kept = batch.select(["path", "n", "depth", "rep", "pivot", "sample"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(near), pa.array(sure)], names=[*kept.schema.names, "near", "linked"])

    return members.mapInArrow(
        compare, "path bigint, n bigint, depth bigint, rep bigint, pivot bigint, sample array<int>, near boolean, linked boolean"
    )


def _linked_with_rest(compared: DataFrame) -> DataFrame:
    """``path, side, rep``: buckets in which each linked document meets each one of its old bucket that is not.

    Both sides are dealt into parts of half a small bucket, and every two parts form a bucket.
    """
    half, linked = SMALL_BUCKET // 2, F.col("linked")
    parts = _stored(compared.groupBy("path").agg(
        F.ceil(F.count(F.when(linked, 1)) / half).alias("p"), F.ceil(F.count(F.when(~linked, 1)) / half).alias("q")
    ).where("p > 0 and q > 0"))
    own, others = F.when(linked, F.col("p")).otherwise(F.col("q")), F.when(linked, F.col("q")).otherwise(F.col("p"))
    dealt = compared.join(_sent_whole(parts, BROADCAST_PIVOTS), "path").select(
        "path", "rep", "linked", F.pmod(F.xxhash64("rep", "path"), own).alias("part"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other")
    )
    first, second = F.when(linked, F.col("part")).otherwise(F.col("other")), F.when(linked, F.col("other")).otherwise(F.col("part"))
    return dealt.select(F.xxhash64("path", first, second).alias("path"), F.when(linked, 1).otherwise(2).alias("side"), "rep")


def candidate_pairs(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``a, b`` pairs of documents that probably reach the similarity, each once.

    Documents of a small bucket are all compared with each other.  In a large one, they
    are compared with one of them, picked at random.  Those that are surely similar to it
    are linked through it and need no further split, so a large group of near copies costs
    one pair per member and run instead of all pairs.  They are still compared with the
    rest of the bucket, which may hold documents that are similar to them alone.

    Documents just below the threshold to each other part slowly.  So the more often a
    bucket was split and the larger it still is, the more steps its next split takes.
    Each step may also part similar documents.  Those that took more steps than the runs
    so far allow for take part in further runs, until the recall holds at their depth.
    """
    overlap = 2 * similarity / (1 + similarity)
    steps = F.floor(F.log2(F.col("n") / SMALL_BUCKET)) + 1
    marks = sets.select("rep", "size", "marks")
    all_paths, small, across, found = [], [], [], []
    members, done, depth = sets, 0, EXPECTED_DEPTH
    while done < (runs := runs_for(recall, depth)):
        paths, splits, parted = _split(members, overlap, range(done, runs)), 0, []
        while True:
            paths = _stored(paths)
            buckets = _stored(paths.groupBy("path").agg(
                F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("rep", "path"), "rep"))["rep"].alias("pivot")
            ).where("n > 1"))
            all_paths.append(paths.select("path", "rep"))
            small.append(buckets.where(F.col("n") <= SMALL_BUCKET).select("path"))
            large = buckets.where(F.col("n") > SMALL_BUCKET)
            if large.isEmpty():
                break
            pivots = _stored(large.join(marks.toDF("pivot", "pivot_size", "pivot_marks"), "pivot"))
            compared = paths.join(_sent_whole(pivots, BROADCAST_PIVOTS), "path").where("rep <> pivot")
            compared = _stored(_compared_with_pivot(compared.join(sets, "rep"), similarity))
            found.append(compared.where("near").select(F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")))
            across.append(_linked_with_rest(compared))
            splits += 1
            rest = compared.where("not linked").withColumn("steps", F.least(steps, F.lit(splits)))
            rest = rest.withColumn("depth", F.col("depth") + F.col("steps"))
            parted.append(rest.select("rep", "depth"))
            paths = _split(rest, overlap)
        done = runs
        if parted:
            deep = _stored(reduce(DataFrame.union, parted).where(F.col("depth") > depth).groupBy("rep").agg(F.max("depth").alias("depth")))
            members, depth = sets.join(deep.select("rep"), "rep"), deep.agg(F.max("depth")).first()[0] or depth
    members = reduce(DataFrame.union, all_paths).join(reduce(DataFrame.union, small), "path")
    members = reduce(DataFrame.union, across, members.select("path", F.lit(0).alias("side"), "rep"))
    return reduce(DataFrame.union, found, _pairs_in_buckets(members.join(marks, "rep"), similarity)).distinct()


def _shared(tokens: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many tokens each set of ``left`` has in common with each set of ``right``."""
    row = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    row, column = row[count[column] > 1], (np.cumsum(count > 1) - 1)[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, TOKEN_COLUMNS):
        a, b = np.searchsorted(column, (first, first + TOKEN_COLUMNS))
        held = np.zeros((len(tokens), min(TOKEN_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held[left] @ held[right].T
    return common


def similar_pairs(texts: DataFrame, candidates: DataFrame, similarity: float, words: int) -> DataFrame:
    """``rep, root, n_links``: the similar pairs among all documents that candidates connect, summed up.

    Every two documents of a connected group are compared by their full shingle sets,
    whether or not they are a candidate pair themselves.  A large group is dealt into
    parts, and each task compares two of them.  It returns one row per document with
    similar ones there: their number, and a document that they connect it to.
    """

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            hashes, sizes = _shingle_sets(part, data, offsets, words)
            tokens = (hashes >> np.uint64(32)).astype(np.uint32)
            packed = [x.tobytes() for x in np.split(tokens, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], names=["doc_id", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches, "block"):
            block, part, rep = (int64_column(rows, c) for c in ("block", "part", "rep"))
            sets = [np.unique(np.frombuffer(v.as_buffer(), np.uint32)) for v in rows.column(rows.schema.get_field_index("tokens"))]
            sizes, out = np.array([len(x) for x in sets]), []
            bounds = np.flatnonzero(np.diff(block, prepend=block[0] - 1, append=block[-1] + 1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = part[a:b]
                left, right = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
                common = _shared(sets[a:b], left, right).astype(float)
                size = sizes[a:b]
                good = common * (1 + similarity) >= similarity * np.add.outer(size[left], size[right]) - 1e-9
                x, y = np.nonzero(good)
                x, y = left[x], right[y]
                if own[0] == own[-1]:
                    x, y = x[x < y], y[x < y]
                links = np.bincount(np.concatenate([x, y]), minlength=b - a)
                linked = np.flatnonzero(links)
                out.append((rep[a:b][linked], rep[a:b][_roots(x, y, b - a)[linked]], links[linked]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["rep", "root", "n_links"])

    groups = _stored(connected(candidates))
    groups = _stored(groups.union(groups.select("root", "root").distinct()))
    parts = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / GROUP_PART).alias("parts"))
    # A broadcast leaves the whole texts where they are.
    wanted = _sent_whole(groups.select(F.col("rep").alias("doc_id")), BROADCAST_IDS)
    sets = _stored(
        texts.join(wanted, "doc_id", "left_semi").mapInArrow(full_sets, "doc_id bigint, tokens binary").dropDuplicates(["doc_id"])
    )
    part, other = F.pmod(F.xxhash64("rep"), "parts"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        groups.join(parts, "root").select("root", "rep", part.alias("part"), other.alias("other"))
        .select(F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "part", "rep")
        .join(sets.withColumnRenamed("doc_id", "rep"), "rep").repartition("block").sortWithinPartitions("block", "part")
    )
    return dealt.mapInArrow(compare, "rep bigint, root bigint, n_links bigint")


def connected(links: DataFrame) -> DataFrame:
    """``rep, root``: for every document with a link ``a, b``, the smallest id it is connected to.

    Each round points a document's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until every document points to its root.
    """
    edges, before = _stored(links.select(F.greatest("a", "b").alias("rep"), F.least("a", "b").alias("root")).distinct()), None
    # Equal digests mean that the last round changed nothing.
    digest = F.count(F.lit(1)), F.sum(F.xxhash64("rep", "root").cast("decimal(38,0)"))
    while (now := edges.agg(*digest).first()) != before:
        both = edges.union(edges.select("root", "rep")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = _stored(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges, before = _stored(
            larger.join(least, "u").select(F.col("v").alias("rep"), F.col("m").alias("root")).where("rep != root")
            .union(least.toDF("rep", "root")).distinct()
        ), now
    return edges


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    similarity: float = 0.8, words: int = 5, recall: float = 0.99,
) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of at least ``similarity``.

    Compares the sets of ``words``-word shingles; words are runs of letters and digits
    with A-Z in lower case.  Returns ``doc_id, class_id, n_links``, one row per input
    row.  ``class_id`` is the smallest id of the group, and a document's own id if it
    has no similar one.  ``n_links`` counts the different shingle sets of the
    group that reach the similarity to the document's own.

    Texts with equal shingle sets are always in one group.  Texts without words (null
    and empty ones too) and rows without an id are not compared.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("body"))
    comparable = texts.where("doc_id is not null and body is not null")
    samples = _stored(shingle_samples(comparable, words))
    # Of documents with equal sets, the one with the smallest id stands for all.
    first = F.min(F.struct("doc_id", "size", "sample", "marks")).alias("first")
    sets = _stored(samples.groupBy("set_key").agg(first).select("set_key", F.col("first.doc_id").alias("rep"), "first.size", "first.sample", "first.marks"))
    member = samples.select("doc_id", "set_key").join(sets.select("set_key", "rep"), "set_key").select("doc_id", "rep")
    pairs = _stored(candidate_pairs(sets, similarity, recall))
    links = _stored(similar_pairs(comparable, pairs, similarity, words))
    degrees = links.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    classes = member.join(connected(links.select(F.col("rep").alias("a"), F.col("root").alias("b")).where("a <> b")), "rep", "left").join(degrees, "rep", "left").select(
        "doc_id", F.coalesce("root", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    ).dropDuplicates(["doc_id"])
    return texts.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
