"""Loading the landed tables as decoded, position-unique DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.decode import (
    ACCEPTED_COLUMNS,
    accepted,
    parse_orders,
    reject_candidates,
    rejected,
)
from ordertide.sources.topics import (
    distinct_positions,
    read_changelog,
    read_topic,
    table_path,
    topic_messages,
)

ORDER_FEED = "order_feed"
RETRY_FEED = "retry_feed"
DEAD_LETTER_FEED = "dead_letter_feed"
STATE_CHANGELOG = "state_changelog"

# Landed tables of messages and the topics they hold.
TOPICS = {ORDER_FEED: "orders", RETRY_FEED: "orders_retry", DEAD_LETTER_FEED: "orders_dlq"}


def feed_messages(spark: SparkSession, tables_dir: str, feed: str = ORDER_FEED) -> DataFrame:
    """Raw messages of a landed topic with ``event_ts``, before de-duplication."""
    return topic_messages(read_topic(spark, table_path(tables_dir, feed)))


def load_orders(spark: SparkSession, tables_dir: str, feed: str = ORDER_FEED) -> DataFrame:
    """Accepted orders of a landed topic, one row per position.

    Decoding is a per-row projection, so it runs before the de-duplicating
    shuffle; that shuffle then carries only the decoded columns a query uses.
    The accept filter comes after the shuffle, which keeps the optimizer from
    pushing it below the decoding and evaluating the decoding twice.
    """
    parsed = parse_orders(feed_messages(spark, tables_dir, feed))
    return accepted(distinct_positions(parsed.select(*ACCEPTED_COLUMNS, "reason")))


def load_rejects(spark: SparkSession, tables_dir: str, feed: str = ORDER_FEED) -> DataFrame:
    """Undecodable messages of a landed topic with their reason, one row per position."""
    parsed = parse_orders(feed_messages(spark, tables_dir, feed))
    return rejected(distinct_positions(reject_candidates(parsed)))


def load_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed state changelog, exact repeated records collapsed."""
    return read_changelog(spark, table_path(tables_dir, STATE_CHANGELOG)).dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"])
