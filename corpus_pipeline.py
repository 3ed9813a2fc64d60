"""The corpus pipeline: from raw documents to piece ids for training.

Each stage is a function of (spark, docs, tables_dir).  It works on all documents that
the stage before it kept and, except for the last one, returns the same columns.
Between stages, documents are written as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.benchmark_overlap import benchmark_overlap
from ordertide.llm.jobs import piece_model, toxicity_training_labels
from ordertide.llm.pieces import encode_and_decode_pieces
from ordertide.llm.repeated_lines import without_repeated_lines
from ordertide.llm.similar_documents import similar_documents
from ordertide.llm.toxicity import fit_toxicity, score_toxicity
from ordertide.session import new_work_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All rows but those whose id is rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, toxicity_training_labels(labels))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long lines that five or more documents share from all but one of them."""
    cut = without_repeated_lines(docs, carry=tuple(c for c in docs.columns if c != "text"))
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("bigint")}
    return cut.select([new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, similar_documents(docs).where("doc_id <> class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, benchmark_overlap(docs, benchmark).where("n_hit > 0"))


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the text that they decode to."""
    return encode_and_decode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark contamination", drop_contaminated),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
