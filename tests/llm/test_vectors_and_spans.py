"""Clusters, hard negatives and personal data against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from ordertide.llm import jobs
from ordertide.llm import personal_data as pd_
from ordertide.llm.centroid_clusters import centroid_clusters
from ordertide.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, parts int, score double"


def made_vectors(count: int, size: int, seed: int) -> list[tuple]:
    """Random vectors with many equal ones, and odd rows: nulls, not-a-number, infinity, other sizes."""
    draw = random.Random(seed)
    rows = [(i, [round(draw.gauss(0, 0.2), 2) for _ in range(size)], draw.randrange(4)) for i in range(count)]
    rows += [(i + count, list(rows[5][1]), i % 3) for i in range(count // 2)]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    rows += [(9000 + i, vector, 1) for i, vector in enumerate(odd)]
    return [(*row, "x", 1, 0.5) for row in rows]


def whole(vector, scale):
    return [math.floor(scale * x) for x in vector]


def f32(rows):
    import numpy as np
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]


def usable(vector, size=None) -> bool:
    return bool(vector) and (size is None or len(vector) == size) and all(x is not None and math.isfinite(x) for x in vector)


def test_clusters_against_plain_rounds(spark):
    rows = f32(made_vectors(60, 8, 1) + [(8000, [0.1] * 7, 1, "x", 1, 0.5)])
    got = {r.vec_id: r for r in centroid_clusters(spark.createDataFrame(rows, SCHEMA).repartition(3), k=5, rounds=3, size=8).collect()}
    kept = {r[0]: whole(r[1], 64) for r in rows if usable(r[1], 8)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(3):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    final = {i: nearest(v) for i, v in kept.items()}
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == final
    for r in got.values():
        assert r.cluster_inertia == sum(d for d, c in final.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in final.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.25, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in centroid_clusters(two, size=2).collect()) == [0, 0, 0]
    assert centroid_clusters(two.where("false"), size=2).collect() == []


@pytest.mark.parametrize("block_anchors", [8192, 3])
def test_hard_negatives_against_all_pairs(spark, block_anchors):
    rows = f32(made_vectors(70, 11, 2)) + [(9100, [0.1] * 11, None, "x", 1, 0.5), (None, [0.1] * 11, 1, "x", 1, 0.5)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, block_anchors=block_anchors)
    usable_rows = [(i, whole(v, 256), label) for i, v, label, *_ in rows if i is not None and label is not None and usable(v)]
    expected = set()
    for i, a, label in usable_rows:
        if i % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, b, other in usable_rows if j != i)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:3]:
            fitting = [r for r in ranked if r[2] != label and 80 * -minus <= 100 * -r[0] <= 100 * -minus][:4]
            expected |= {(i, positive, n + 1, r[1], -minus, -r[0]) for n, r in enumerate(fitting)}
    found = [tuple(r) for r in got.collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame(made_vectors(6, 3, 3), SCHEMA)
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []


# Made-up contact data, usual and odd.
TEXTS = [
    None, "", "no data", "mail jo.e+x@a-b.example.org, or jo@x", "a@b.c@d.e f@g.h", "@a.b %@a.b", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.01",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "5500005555555559 4111111111111111", "+1 (017) 555-7713. +12 345 +49 30 12345678901234567",
    "é+44 20 7946 0958 10.0.0.1é", "+1.2.3.4.5.6.7.8.9", "9" * 5000 + ".1.1.1", "1 " * 3000, "x" * 200_000 + "@", "+" * 5000, "a@" * 5000 + "b.c",
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            fits = [lambda: True, lambda: all(int(p) < 256 for p in m[0].split(".")),
                    lambda: 16 <= len(digits) <= 19 and pd_.check_digit_fits(digits), lambda: 8 <= len(digits) <= 15]
            if fits[kind]():
                found.append((kind, *m.span()))
    return found


def test_patterns_against_plain_search():
    draw = random.Random(3)
    short = ["".join(draw.choices("a1.@+- (", k=30)) for _ in range(3000)]
    for text in [t for t in TEXTS if t and len(t) < 4000] + short:
        assert pd_.pattern_spans(text) == plain_spans(text), text
    for text in TEXTS:
        pd_.pattern_spans(text or "")  # long runs take time in proportion to their length


def test_check_digit():
    assert pd_.check_digit_fits("4111111111111111") and not pd_.check_digit_fits("4111111111111112")


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return pd_.fit_personal_data(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_unusual_forms_on_held_out_examples(model):
    """Made-up values in other words and with other digits than in training."""
    words = ["Please write to the office or call before noon", "siehe auch die Angaben auf der letzten Seite"]
    examples = pd_.training_examples(words, 1600, seed=77)
    right = wrong = wanted = 0
    for text, marked in examples:
        found = set(model.spans(text))
        right, wrong, wanted = right + len(found & set(marked)), wrong + len(found - set(marked)), wanted + len(marked)
    assert right >= 0.95 * wanted and wrong <= 0.05 * wanted


def test_personal_data_of_odd_rows(spark, model):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(0, "10[.]0[.]0[.]7", "x", 1), (None, "jo (at) example (dot) org", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int").repartition(3)
    got = pd_.find_personal_data(docs, model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.spans for r in got if r.doc_id}
    for i, text in enumerate(TEXTS[1:14], 1):
        usual = [(s.kind, s.start, s.end) for s in by_id[i] if s.usual]
        assert usual == [(pd_.KINDS[k], a, b) for k, a, b in pd_.pattern_spans(text)]
        taken = [(s.start, s.end) for s in by_id[i] if s.usual]
        assert all(s.end <= a or s.start >= b for s in by_id[i] if not s.usual for a, b in taken)
    assert [(s.kind, s.start, s.end) for r in got if r.doc_id is None for s in r.spans] == [("email", 0, 25)]
    assert [("ip", 0, 14)] in [[(s.kind, s.start, s.end) for s in r.spans] for r in got if r.doc_id == 0]
    assert pd_.find_personal_data(docs.where("false"), model).collect() == []


def test_personal_data_of_all_documents(spark, small_dir):
    """The job's counts and digests, against the patterns as written."""
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    total = 0
    for row in jobs.personal_data(spark, small_dir).collect():
        usual = [(pd_.KINDS[k], a, b) for k, a, b in plain_spans(texts[row.doc_id])]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in usual) for kind in pd_.KINDS]
        places = [":".join(map(str, span)) for span in usual]
        assert row.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert set(places) <= set(row.spans.split(","))
        total += len(usual)
    assert total
