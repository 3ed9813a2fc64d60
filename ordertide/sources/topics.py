"""Landed topics as DataFrames.

A topic is landed as Parquet with one row per delivered message: its partition,
offset, broker time, key and raw payload.  An at-least-once connector may land
the same message more than once; such copies share partition and offset and
are identical, so a position identifies a message.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schema import CHANGELOG_SCHEMA, MESSAGE_SCHEMA, POSITION


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic with the fixed message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed state changelog with its fixed schema."""
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(path)


def stream_topic(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landed topic folder, one micro-batch per new file set.

    ``file_glob`` selects the topic when the folder holds several tables; it may
    name a single file or a table that is a folder of files.  The file source records processed files in the checkpoint, so a
    restarted query resumes after the last committed batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not file_glob:
        return reader.parquet(folder)
    if not any(c in file_glob for c in "*?[{"):
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"  # only a pattern may stand for a single file
    return reader.parquet(posixpath.join(folder, file_glob))


def topic_messages(raw: DataFrame) -> DataFrame:
    """Raw messages with their position; ``event_ts`` is the broker time."""
    return raw.select(
        "kafka_partition",
        "kafka_offset",
        F.col("broker_ts").alias("event_ts"),
        "msg_key",
        "payload",
    )


def kafka_messages(records: DataFrame) -> DataFrame:
    """Messages from the rows of Spark's Kafka source, batch or stream.

    Key and value are UTF-8 text and stay as they are.  Pass the result to the decoder
    like landed messages; ``topic`` tells them apart when several topics are read.
    """
    return records.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("event_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def distinct_positions(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per position: repeated deliveries of a message collapse to one.

    Copies are identical, so which copy survives does not matter.  Applied after
    projection, the shuffle carries only the columns a query still needs.
    """
    return df.dropDuplicates(keys or POSITION)
