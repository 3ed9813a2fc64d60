"""Ready-made jobs: each reads a folder of tables and returns one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.benchmark_overlap import benchmark_overlap
from ordertide.llm.centroid_clusters import centroid_clusters
from ordertide.llm.chat_trees import format_conversations, read_conversations
from ordertide.llm.exact_duplicates import exact_duplicates
from ordertide.llm.main_text import extract_main_text
from ordertide.llm.personal_data import KINDS, find_personal_data, fit_personal_data
from ordertide.llm.pieces import encode_and_decode_pieces
from ordertide.llm.repeated_lines import without_repeated_lines
from ordertide.llm.repeated_passages import without_repeated_passages
from ordertide.llm.similar_documents import similar_documents
from ordertide.llm.toxicity import fit_toxicity, score_toxicity
from ordertide.llm.web_archives import read_archives, write_archives
from ordertide.session import new_work_dir

# Documents in this fifth are kept from training, so that accuracy can be measured on them.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model(path: str | None = None) -> str:
    """The SentencePiece model file: the given one, or ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat ten or more successive words of a benchmark item."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out fifth."""
    return labels.where(f"not ({HELD_OUT})")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the sentences that cause it."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, toxicity_training_labels(_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of fifty or more words that an earlier document has."""
    return without_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations as a prefix tree, read them back and describe what was read."""
    read = read_conversations(*format_conversations(rows))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: five-word shingles with a Jaccard similarity of 0.8 or more."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read their records back."""
    archives = write_archives(_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of several identical documents stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the long lines that five or more documents share."""
    return without_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    text = extract_main_text(_table(spark, tables_dir, "pages"))
    return text.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and the digest of the text that they decode to."""
    docs, model = _table(spark, tables_dir, "documents"), piece_model(model_file)
    decoded = encode_and_decode_pieces(docs, model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of the usual forms, and all places."""
    docs = _table(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_personal_data(docs))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    usual = F.filter("spans", lambda s: s["usual"])
    kinds = F.transform(usual, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(text(usual), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings after three rounds, with the inertia of each."""
    return centroid_clusters(_table(spark, tables_dir, "embeddings"))
