"""Text operators against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordertide.llm import similar_documents as similarity
from ordertide.llm.benchmark_overlap import benchmark_overlap
from ordertide.llm.exact_duplicates import exact_duplicates
from ordertide.llm.repeated_lines import without_repeated_lines
from ordertide.llm.repeated_passages import without_repeated_passages
from ordertide.llm.similar_documents import similar_documents

WORDS = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
LINE = "This line of boilerplate is longer than forty characters"


def passage(start: int, length: int, separator: str = " ") -> str:
    return separator.join(WORDS[start:start + length])


# Made-up texts: copies, near copies, shared lines and passages, and empty, null and long ones.
TEXTS = {
    1: passage(0, 120), 2: passage(0, 120), 3: passage(0, 119) + " changed", 4: None, 5: "", 6: " \t\n ", 7: "one",
    8: "x " * 5 + passage(30, 60, "\n") + " end", 9: passage(200, 49), 10: passage(200, 49), 11: "A B  c d",
    12: f"  {LINE.upper()} \nown text\n\n", 13: f"{LINE}\n{LINE}", 14: f"first\n{LINE}", 15: LINE, 16: f"{LINE}\r\nlast", 17: LINE.lower(),
    18: "repeat " * 5000, 19: passage(300, 100) + "\n" + passage(0, 30), 20: "ONE",
}


@pytest.fixture(scope="module")
def docs(spark):
    # Column names that the operators also use inside.
    rows = [(i, t, "en", i) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, body string, size long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[text or ""].append(i)
    for i, row in by_id(exact_duplicates(docs)).items():
        group = groups[TEXTS[i] or ""]
        digest = hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (max(group), len(group), i == max(group), digest)


def test_repeated_passages(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in TEXTS.items()}
    first = {}
    for i, own in words.items():
        for j in range(len(own) - 49):
            first.setdefault(tuple(own[j:j + 50]), i)
    found = by_id(without_repeated_passages(docs))
    for i, own in words.items():
        keep = [True] * len(own)
        for j in range(len(own) - 49):
            if first[tuple(own[j:j + 50])] < i:
                keep[j:j + 50] = [False] * 50
        assert found[i].kept == " ".join(w for w, k in zip(own, keep) if k)
        assert (found[i].n_words, found[i].n_removed) == (len(own), keep.count(False))
    assert found[2].n_removed == 120 and found[8].n_removed == 60


def test_repeated_lines(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in TEXTS.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(without_repeated_lines(docs, carry=("body", "size")))
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert (found[i].carried.body, found[i].carried.size) == ("en", i)
    assert found[13].n_dropped == 2 and found[17].n_dropped == 0


def test_similar_documents(docs):
    found = by_id(similar_documents(docs))
    # Texts 14 and 16 share five of six shingles with 15, and so form one group through it.
    assert {i: r.class_id for i, r in found.items() if r.class_id != i} == {2: 1, 3: 1, 10: 9, 20: 7, 15: 14, 16: 14, 17: 14}
    assert found[3].n_links == 1 and found[4].n_links == found[19].n_links == 0


def test_large_group_of_near_copies(spark):
    # Sixty texts that differ in one word each, and sixty unrelated ones.
    near = [(i, f"{passage(0, 200)} own{i} {passage(200, 200)}") for i in range(60)]
    other = [(i, " ".join(f"t{i}x{j}" for j in range(50))) for i in range(60, 120)]
    rows = similar_documents(spark.createDataFrame(near + other, "doc_id long, text string")).collect()
    assert {r.class_id for r in rows if r.doc_id < 60} == {0}
    assert all(r.class_id == r.doc_id for r in rows if r.doc_id >= 60)


def test_all_links_of_a_group_are_counted(spark):
    texts = [(i, f"{passage(0, 200)} own{i} {passage(200, 200)}") for i in range(3)]
    rows = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.class_id, r.n_links) for r in rows] == [(0, 2)] * 3


def test_large_bucket_keeps_links_of_outlying_documents(spark, monkeypatch):
    # Text 101 is similar to text 100 only, which is similar to all others.
    monkeypatch.setattr(similarity, "SMALL_BUCKET", 20)
    texts = [(i, f"{passage(0, 200)} own{i}") for i in range(100)] + [(100, passage(0, 177)), (101, passage(0, 157))]
    rows = {r.doc_id: r for r in similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert {r.class_id for r in rows.values()} == {0}
    assert rows[100].n_links == 101 and rows[101].n_links == 1


def test_recall_in_buckets_that_part_slowly(spark, monkeypatch):
    # Eighty pairs just above the threshold; all other texts are about 0.65 similar, so that every shingle is frequent.
    monkeypatch.setattr(similarity, "SMALL_BUCKET", 10)
    draw, texts = random.Random(1), []
    for i in range(80):
        places = draw.sample(range(5, 195, 6), 8)
        for own in (places[:4], places):
            texts.append((len(texts), " ".join(f"own{i}x{j}" if j in own else WORDS[j] for j in range(200))))
    rows = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sum(r.doc_id % 2 and r.class_id == r.doc_id - 1 for r in rows) >= 79


def benchmark_hits(text, items, size=10):
    """Hit words and found items of one text, from comparing all its windows."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        length = min(size, len(item_words))
        windows = {tuple(item_words[i:i + length]) for i in range(len(item_words) - length + 1)} if length else ()
        for i in range(len(own) - length + 1 if length else 0):
            if tuple(own[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def test_benchmark_overlap(spark, docs):
    # Only A-Z is lower-cased, so an item in capitals with accents (10) is not found and one without (11) is.
    items = [(1, passage(20, 15)), (2, "One"), (10, passage(25, 15).upper()), (11, passage(50, 6).upper()), (3, None), (4, "..."), (5, "no such words")]
    found = by_id(benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, row in found.items():
        assert (row.n_words, row.n_hit, sorted(row["items"])) == benchmark_hits(TEXTS[i], items), i
    assert found[1]["items"] == ["1", "11"]


def test_benchmark_overlap_of_rows_that_share_an_id(spark):
    rows = [(1, passage(0, 12)), (1, "clean"), (1, passage(0, 12)), (1, None), (2, passage(0, 10))]
    found = benchmark_overlap(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, passage(0, 12))], "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found.collect()) == [(1, 0, 0), (1, 1, 0), (1, 12, 12), (1, 12, 12), (2, 10, 10)]


def test_empty_tables(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_duplicates(no_docs), without_repeated_passages(no_docs), without_repeated_lines(no_docs),
        similar_documents(no_docs), benchmark_overlap(no_docs, benchmark),
    ):
        assert result.count() == 0


def test_passages_against_all_windows(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    first, texts = {}, {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.select("doc_id", "text").collect()}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][at:at + 50]), i)
    removed = 0
    for row in without_repeated_passages(docs).collect():
        words, gone = texts[row.doc_id], set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < row.doc_id:
                gone |= set(range(at, at + 50))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept == " ".join(w for at, w in enumerate(words) if at not in gone)
        removed += len(gone)
    assert removed
