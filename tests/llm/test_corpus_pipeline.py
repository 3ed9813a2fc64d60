"""Every stage of the corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ordertide.llm.jobs import piece_model

# Made-up words; the ones for toxic texts stand for insults.
PLAIN = [f"word{i}" for i in range(300)]
LINE = "This notice is longer than forty characters and on many pages"
COLUMNS = "doc_id long, text string, lang string, kept string, label int, n_chars long"


def text(start: int, length: int = 40) -> str:
    return " ".join(PLAIN[start:start + length])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    toxic = [(i, f"{text(i % 20, 3)}. {PLAIN[i % 9]} vile scum! {text(i % 30, 3)}") for i in range(1, 41)]
    clean = [(i, f"{text(i % 20, 3)}. {text(i % 30, 3)}! {text(i % 9, 3)}") for i in range(41, 161)]
    odd = [
        (200, None), (201, ""), (None, "no id"), (202, text(200, 60)), (203, text(200, 60)), (204, text(200, 59) + " other"),
        (205, f"own words {LINE}"), *[(210 + i, f"{LINE}\nlast {PLAIN[i]} of {i}") for i in range(6)], (220, "intro " + text(260, 20)), (221, "x" * 100_000)]
    rows = [(i, t, "en", "k", 1, len(t or "")) for i, t in toxic + clean + odd]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i <= 40)) for i in range(1, 161)] + [(None, 1), (7000, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(262, 12)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def after(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    if stage != "pieces":
        assert result.columns == docs.columns
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.where("false"), tables).count() == 0
    rows = result.collect()
    return {r.doc_id: r for r in rows}, len(rows), docs.count()


def test_toxic_documents_go(spark, tables):
    kept, _, _ = after(spark, tables, "toxicity")
    assert not set(range(1, 41)) & set(kept) and {None, 200, 201, 202, 221} <= set(kept) and set(range(41, 161)) <= set(kept)


def test_repeated_lines_go_from_all_but_one(spark, tables):
    kept, rows, before = after(spark, tables, "repeated lines")
    assert rows == before
    assert kept[210].text == "last word0 of 0" and kept[215].text.startswith(LINE) and kept[205].text.endswith(LINE)
    assert kept[210].n_chars == len(kept[210].text) and kept[200].label == 1


def test_one_of_similar_documents_stays(spark, tables):
    kept, _, _ = after(spark, tables, "similar documents")
    assert 202 in kept and 203 not in kept and 204 not in kept and {None, 200, 201, 221} <= set(kept)


def test_benchmark_passages_go(spark, tables):
    kept, _, _ = after(spark, tables, "benchmark contamination")
    assert 220 not in kept and {None, 200, 201, 202, 41} <= set(kept)


def test_pieces_decode_to_the_text(spark, tables):
    assert piece_model()
    kept, rows, before = after(spark, tables, "pieces")
    assert rows == before and kept[202].text == text(200, 60) and kept[200].text == "" and len(kept[221].ids) > 0
