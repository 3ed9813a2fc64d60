"""Strict decoding: accepted shapes, rejected shapes, defaults and exact strings."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertide.sources.decode import decode_orders, order_rejects
from ordertide.sources.topics import distinct_positions, topic_messages
from tests.util import messages

GOOD = '"order_id": "ORD-1", "user_id": "u", "product": "P", "quantity": 2, "price": 9.5'


def _cases(spark):
    payloads = {
        1: "{" + GOOD + "}",                                           # defaults filled
        2: "{" + GOOD + ', "retry_count": null, "error_message": null}',
        3: '{"order_id": 123, "user_id": "u", "product": "P", "quantity": 1, "price": 10}',
        4: "{" + GOOD + ', "channel": "web", "currency": "USD"}',      # extra fields ignored
        5: '{"user_id": "u", "product": "P", "quantity": 1, "price": 1.0}',
        6: '{"order_id": "A", "user_id": "u", "product": "P", "quantity": "2", "price": 1.0}',
        7: '{"order_id": "A", "user_id": "u", "product": "P", "quantity": 2.5, "price": 1.0}',
        8: '{"order_id": "A", "user_id": "u", "product": "P", "quantity": 1, "pr',
        9: "",
        10: None,
        11: '["ORD-1", 1]',
        12: '"ORD-1"',
        13: '{"order_id": "A", "user_id": "u", "product": " Caf\\u00e9 ", "quantity": -3, "price": -0.5}',
        14: '{"order_id": "A", "user_id": null, "product": "P", "quantity": 1, "price": 1.0}',
        15: '{"order_id": "A", "user_id": "u", "product": "P", "quantity": 1, "price": "1.0"}',
        16: '{"order_id": "A", "user_id": "u", "product": "P", "quantity": 1, "price": 1, "retry_count": "1"}',
        17: '{"order_id": "A", "user_id": "u", "product": "P", "quantity": 1, "price": 1, "error_message": 5}',
        19: "{" + GOOD + "} xyz",
        20: "{" + GOOD + "}{" + GOOD + "}",
        21: "{" + GOOD + "}}",
        22: "{" + GOOD + "}] xyz",
        23: "{" + GOOD + "}, {" + GOOD + "}",
        24: '{"order_id": 5.0, "user_id": "u", "product": "P", "quantity": 1, "price": 1}',
        25: '{"order_id": 12345678901234567890123, "user_id": "u", "product": "P", "quantity": 1, "price": 1}',
        26: '{"order_id": ' + "9" * 41 + ', "user_id": "u", "product": "P", "quantity": 1, "price": 1}',
        27: "{" + GOOD + '},"end of payload"] xyz',
        28: '{"order_id": 1e40, "user_id": "u", "product": "P", "quantity": 1, "price": 1}',
        18: '{"order_id": 1.5, "user_id": "u", "product": "P", "quantity": 1, "price": 1}',
    }
    rows = [(0, k, "2026-03-02 00:00:00", None, v) for k, v in payloads.items()]
    rows.append((0, 1, "2026-03-02 00:00:00", None, payloads[1]))  # exact redelivery
    return topic_messages(messages(spark, rows))


def test_accepted_rows_and_defaults(spark):
    got = {r.kafka_offset: r for r in distinct_positions(decode_orders(_cases(spark))).collect()}
    assert sorted(got) == [1, 2, 3, 4, 13, 25, 26]
    assert (got[1].retry_count, got[1].error_message) == (0, "")
    assert (got[2].retry_count, got[2].error_message) == (0, "")
    assert got[26].order_id == "9" * 41
    assert got[3].order_id == "123" and got[3].price == 10.0
    assert got[13].product == " Café " and got[13].quantity == -3 and got[13].price == -0.5


def test_rejects_cover_every_other_position(spark):
    msgs = _cases(spark)
    rejects = {r.kafka_offset: r.reason for r in distinct_positions(order_rejects(msgs)).collect()}
    accepted = {r.kafka_offset for r in decode_orders(msgs).collect()}
    every = {r.kafka_offset for r in msgs.select("kafka_offset").distinct().collect()}
    assert set(rejects) | accepted == every and not (set(rejects) & accepted)
    assert rejects[5] == "missing or null field: order_id"
    assert rejects[6] == rejects[7] == "quantity is not a JSON integer"
    assert {rejects[k] for k in (8, 19, 20, 21, 22, 23, 27)} == {"malformed JSON"}
    assert rejects[28] == rejects[24] == "order_id is not a string or integer"
    assert rejects[9] == "empty payload"
    assert rejects[10] == "null payload"
    assert rejects[11] == rejects[12] == "payload is not a JSON object"
    assert rejects[14] == "missing or null field: user_id"
    assert rejects[15] == "price is not a JSON number"
    assert rejects[16] == "retry_count is not a JSON integer"
    assert rejects[17] == "error_message is not a JSON string"
    assert rejects[18] == "order_id is not a string or integer"


def test_null_payload_keeps_null_text(spark):
    rejects = order_rejects(_cases(spark)).filter(F.col("kafka_offset") == 10).collect()
    assert rejects[0].payload is None
