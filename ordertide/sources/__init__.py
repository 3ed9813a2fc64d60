"""Reading landed topics and changelogs, strict decoding, and publishing messages."""

from ordertide.sources.decode import decode_orders, order_rejects, parse_orders
from ordertide.sources.topics import (
    distinct_positions,
    read_changelog,
    read_topic,
    stream_topic,
    table_path,
    topic_messages,
)

__all__ = [
    "decode_orders",
    "order_rejects",
    "parse_orders",
    "distinct_positions",
    "read_changelog",
    "read_topic",
    "stream_topic",
    "table_path",
    "topic_messages",
]
