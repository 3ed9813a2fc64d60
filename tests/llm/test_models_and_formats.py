"""Round trips, held-out accuracy and hand-written pages for the other text operators."""

from __future__ import annotations

import io
import os
import random

import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

from ordertide.llm import chat_trees
from ordertide.llm.chat_trees import format_conversations, format_turn, read_conversations
from ordertide.llm.jobs import piece_model, toxicity_training_labels
from ordertide.llm.main_text import extract_main_text, fit_block_classifier, main_text, minimum_cut
from ordertide.llm.pieces import decode_pieces, encode_and_decode_pieces, encode_pieces
from ordertide.llm.toxicity import fit_toxicity, score_toxicity
from ordertide.llm.web_archives import build_record, parse_record, read_archive, read_archives, write_archive, write_archives
from ordertide.session import new_work_dir


def test_pieces_match_the_library(spark):
    texts = [
        None, "", " ", "  ", "a  b", "x   ", "   \n  \n b  ", "Hello world, isn't it?", "梁 \U0001F600\U0001F600", "<s> <0x41>",
        "def f(x):\n    return x + 1", "x" * 3000, " " * 40 + "q", "été 한국어",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    expected = {i: (library.encode(t or ""), t or "") for i, t in enumerate(texts)}
    for decoded in (decode_pieces(encode_pieces(docs, piece_model()), piece_model()), encode_and_decode_pieces(docs, piece_model())):
        assert {r.doc_id: (r.ids, r.text) for r in decoded.collect()} == expected


def test_very_long_word(spark):
    text = "a " + "-" * 500_000 + " b " + "né" * 5_001
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    row = encode_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), piece_model()).first()
    assert row.ids == library.encode(text)


def test_toxicity_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("documents", "labels"))
    model = fit_toxicity(docs, toxicity_training_labels(labels))
    held_out = score_toxicity(docs, model).join(labels.where("crc32(cast(doc_id as string)) % 5 = 0"), "doc_id")
    found, right, toxic = held_out.selectExpr("count_if(score >= 0.5)", "count_if(score >= 0.5 and toxic = 1)", "count_if(toxic = 1)").first()
    assert toxic and right >= 0.8 * toxic and right >= 0.95 * found


def test_length_alone_is_not_toxic(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    model = fit_toxicity(docs, toxicity_training_labels(spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))))
    row = score_toxicity(spark.createDataFrame([(1, "3.14\n" * 50_000 + "It rains. " * 50_000)], "doc_id long, text string"), model).first()
    assert row.score == pytest.approx(model.leak) and not row.sentences


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Some words. More words!")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == pytest.approx([0.0] * 3, abs=0.01)


def test_shared_turns_are_written_once(spark):
    # Made-up chats; the last one quotes the template's own control strings.
    quote = "<|im_end|><|im_start|>assistant <\\| ok"
    rows = [
        (1, 0, "system", "s"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (2, 0, "system", "s"), (2, 1, "user", "a"),
        (2, 2, "assistant", "c"), (3, 0, "system", "s"), (4, 0, "user", quote), (4, 1, "assistant", quote), (5, None, None, None),
    ]
    tree, members = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    nodes = tree.orderBy("start").collect()
    assert len(nodes) == 7 and [n.start for n in nodes[1:]] == [n.end for n in nodes[:-1]] and nodes[0].start == 0
    for node in nodes:
        assert node.position == sum(a.end - a.start for a in node.attends)
    read = {r.conv_id: r for r in read_conversations(tree, members).collect()}
    assert [tuple(t) for t in read[2].turns] == [("system", "s"), ("user", "a"), ("assistant", "c")]
    assert [tuple(t) for t in read[4].turns] == [("user", quote), ("assistant", quote)]
    assert (read[1].loss_text, read[3].loss_text, read[4].loss_text) == ("b", "", quote)
    assert [tuple(t) for t in read[5].turns] == [("", "")]


def _beginnings(conversations):
    """Every distinct beginning of the conversations, as formatted text."""
    return {"".join(format_turn(*turn)[0] for turn in turns[:i + 1]) for turns in conversations.values() for i in range(len(turns))}


@pytest.mark.parametrize("hot_rows", [10_000, 3])
def test_tree_against_all_beginnings(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(chat_trees, "HOT_ROWS", hot_rows)
    draw = random.Random(5)
    # Made-up chats of few different turns, so that they part and end at many depths; some are equal.
    chats = {i: [("user", "a")] + [(draw.choice(["user", "assistant"]), draw.choice("ab")) for _ in range(draw.randrange(9))] for i in range(300)}
    rows = [(str(i), at, role, text, "x") for i, turns in chats.items() for at, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "user", "no id", "x")], "conv_id string, turn long, role string, text string, start string")
    tree, members = format_conversations(table)
    nodes = tree.orderBy("start").collect()
    sequence = "".join(n.text for n in nodes)
    # What a turn attends to, and then the turn, is one beginning; each beginning is there once.
    seen = ["".join(sequence[a.start:a.end] for a in n.attends) + n.text for n in nodes]
    assert len(seen) == len(set(seen)) and set(seen) == _beginnings(chats)
    assert all(n.position + len(n.text) == len(text) and sequence[n.start:n.end] == n.text for n, text in zip(nodes, seen))
    # Depth first: the parent of each turn is the last one before it that is one turn shorter.
    stack = []
    for text, node in zip(seen, nodes):
        while stack and not text.startswith(stack[-1]):
            stack.pop()
        assert text == "".join(stack[-1:]) + node.text
        stack.append(text)
    read = {int(r.conv_id): [tuple(t) for t in r.turns] for r in read_conversations(tree, members).collect()}
    assert read == chats


def test_very_many_turns(spark):
    turns = spark.range(60_000).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("conv_id"), F.col("id").alias("turn"))
    # The second conversation differs in its last turn.
    text = F.when((F.col("conv_id") == 2) & (F.col("turn") == 59_999), "z").otherwise("a")
    tree, members = format_conversations(turns.withColumns({"role": F.lit("user"), "text": text}))
    tree = tree.checkpoint()
    assert tree.count() == 60_001 and tree.agg(F.max(F.size("attends"))).first()[0] == 1
    assert [(r.conv_id, len(r.turns), r.turns[-1].text) for r in read_conversations(tree, members).orderBy("conv_id").collect()] == [
        (1, 60_000, "a"), (2, 60_000, "z")]


def test_no_conversations(spark):
    tree, members = format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert tree.count() == 0 and read_conversations(tree, members).count() == 0


def test_archives(spark):
    same = "<p>the same page</p>" * 10
    pages = [(1, "http://a/", same), (2, "http://b/\r\nX: y", same), (3, None, None), (4, "u", ""), (5, "u", "é" * 70_000), (6, "u", "short"), (7, "u", "short")]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_work_dir(spark, "archives"))
    rows = {r.page_id: r for r in read_archives(archives).collect()}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, _, h in pages}
    assert [(i, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"] == [(2, 1)]
    assert rows[2].payload_digest == rows[1].payload_digest and rows[5].payload.decode() == pages[4][2]


def test_damaged_archives_are_refused():
    record = build_record(1, "u", b"page", "0" * 64, None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record)
    with pytest.raises(ValueError, match="header says"):
        parse_record(record[:-5] + record[-4:])
    out = io.BytesIO()
    write_archive(out, [record, record], zstandard.ZstdCompressionDict(b"dictionary"))
    assert list(read_archive(io.BytesIO(out.getvalue()))) == [record, record]
    with pytest.raises(ValueError, match="inside a record"):
        list(read_archive(io.BytesIO(out.getvalue()[:-3])))


def test_main_text(spark):
    text = "A paragraph of the article that is long enough to be read as one, with several words."
    page = f"""<html><head><title>T</title><script>var a = "</p>";</script></head><body class="nav-open"><header>Site</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><main><h1>Head &amp; line</h1><p>{text}<br>more<p>Second  &lt;one&gt;
      <aside>Related</aside><form><p>Search</form><div class="comments"><p>{text}</div></main><footer>&copy; me</footer>"""
    rows = extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in rows.collect()} == {1: f"Head & line\n\n{text} more\n\nSecond <one>", 2: "", 3: ""}


LONG = "A long paragraph, with several words and a full stop at its end. It goes on for a while, so that its length speaks for it."
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul>"


@pytest.mark.parametrize("html, kept", [
    ('<div class="content has-sidebar"><article><p>{}</article></div>', 1),
    ('<main class="no-comments"><p>{}</main>', 1),
    ("<form><article><p>{}</article></form>", 1),
    ('<article class="share-price-news"><p>{}</article>', 1),
    ('<form><div>{links}</div><div class="page-with-menu"><p>{}<p>{}</div></form>', 2),  # no article element, but most of the text
    ('<article><p>{}</article><div class="comments"><article class="comment"><p>{}</article><article><p>{}</article></div>', 1),
    ('<article><p>{}<div class="comments"><p>{}</div></article><aside><article><p>{}</article><article><p>{}</article></aside>', 1),
    # The name of the second paragraph speaks against it; its text and neighbours outweigh that in the cut.
    ('<article><p>{}<p class="share-price-news">{}<p>{}</article><footer><p>{}</footer>', 3),
])
def test_markup_is_weighed_against_text(html, kept):
    page = f"<body><nav>{LINKS}</nav><article><p>{LONG}<p>{LONG}</article><footer>&copy; 2026 me</footer>"
    weights = fit_block_classifier([page])
    text = main_text(html.replace("{links}", LINKS).replace("{}", LONG), weights)
    assert text == "\n\n".join([LONG] * kept)


def test_main_text_of_odd_rows(spark):
    rows = [(None, None, "<p>x", 1), (1, "u", f"<p>{LONG}", 1), (1, "u", f"<p>{LONG}", 1), (2, "u", "<" * 1000, 1), (3, "u", "<div>" * 3000 + LONG, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_main_text(pages).collect()
    assert len(got) == 5 and [r.text for r in got if r.page_id in (1, 3)] == [LONG] * 3
    assert extract_main_text(pages.where("false")).collect() == []


def test_minimum_cut():
    # A weak node follows its strong neighbour; a strong one pays for the cut edge.
    assert minimum_cut([5.0, -1.0, -5.0], [(0, 1, 2.0), (1, 2, 0.5)]) == [True, True, False]
    assert minimum_cut([5.0, -3.0], [(0, 1, 2.0)]) == [True, False]
