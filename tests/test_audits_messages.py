"""Failure causes, lost messages, net revenue, product spellings and Kafka rows, on rows written by hand."""

from __future__ import annotations
from ordertide.sources.decode import decode_orders
from ordertide.sources.topics import kafka_messages, topic_messages
from tests.util import messages, order_json, ts


def _orders(spark, rows):
    """rows: (offset, time, order_id, product, price, retry_count, error text); all made up for the tests."""
    return decode_orders(topic_messages(messages(spark, [
        (0, offset, time, None, order_json(order_id, "u", product, 1, price, retry_count=count, error_message=error))
        for offset, time, order_id, product, price, count, error in rows])))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_kafka_rows_keep_text_nulls_and_empty_values(spark):
    time = ts("2026-03-02 10:00:00")
    records = spark.createDataFrame(
        [(None, " é ".encode(), "orders", 3, 7, time, 0), (b"", None, "orders_dlq", 3, 7, time, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = kafka_messages(records)
    assert got.columns == ["topic", "kafka_partition", "kafka_offset", "event_ts", "msg_key", "payload"]
    assert [(r.topic, r.msg_key, r.payload) for r in got.collect()] == [
        ("orders", None, " é "), ("orders_dlq", "", None)]
