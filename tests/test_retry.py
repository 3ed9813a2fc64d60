"""Scripted retries, the batch retry cycle's laws, and handler error capture."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertide.operators import retry as r
from ordertide.operators.handlers import PythonHandler
from ordertide.sources.decode import decode_orders
from ordertide.sources.topics import topic_messages
from tests.util import messages, order_json

# Scripted outcomes per order id: True means the attempt succeeds.
SCRIPT = {
    "ok-now": [True],
    "one-retry": [False, True],
    "last-chance": [False, False, False, True],
    "exhausted": [False, False, False, False],
    "XFAILX-1": [False, False, False, False],
    "partly": [False, False],
    "at-limit": [False],
    "over-limit": [True],
}
START = {"partly": 2, "at-limit": 3, "over-limit": 7}


def scripted(order):
    # The attempt index follows from the count before the attempt and the start count.
    step = order["retry_count"] - START.get(order["order_id"], 0)
    if not SCRIPT[order["order_id"]][step]:
        raise RuntimeError(f"scripted failure {step + 1} of {order['order_id']}")


def _deliveries(spark):
    rows = []
    for offset, (oid, _) in enumerate(SCRIPT.items()):
        payload = order_json(oid, "u", "P", 1, 1.0, retry_count=START.get(oid, 0), error_message="earlier")
        rows.append((0, offset, "2026-03-02 00:00:00", None, payload))
    return r.first_deliveries(decode_orders(topic_messages(messages(spark, rows))))


def test_scripted_retries(spark):
    attempts = r.process_with_retries(spark, _deliveries(spark), PythonHandler(scripted))
    final = {}
    delays = {}
    for row in attempts.orderBy("attempt").collect():
        final[row.order_id] = (row.route, row.retry_count)
        if row.route == "retry":
            delays.setdefault(row.order_id, []).append(row.delay_s)
    assert final == {
        "ok-now": ("success", 0), "one-retry": ("success", 1), "last-chance": ("success", 3),
        "exhausted": ("dlq", 4), "XFAILX-1": ("dlq", 4), "partly": ("dlq", 4),
        "at-limit": ("dlq", 4), "over-limit": ("success", 7),
    }
    assert delays == {"one-retry": [2], "last-chance": [2, 4, 8], "exhausted": [2, 4, 8],
                      "XFAILX-1": [2, 4, 8], "partly": [8]}
    stats = r.dlq_stats(attempts).first()
    assert (stats.total, stats.success, stats.retry_sent, stats.dlq) == (8, 4, 11, 4)
    assert attempts.count() == 19
    assert r.success_rate(r.dlq_stats(attempts)).first().success_pct == 50.0
    kept = attempts.filter((F.col("order_id") == "one-retry") & (F.col("route") == "success")).first()
    assert kept.error_message == "scripted failure 1 of one-retry"


def test_empty_error_text_is_a_failure(spark):
    def silent(order):
        raise ValueError("")

    out = r.apply_handler(_deliveries(spark), PythonHandler(silent)).collect()
    assert all(row.failed and row.error == "" for row in out)


def test_marker_is_case_sensitive_anywhere(spark):
    rows = [(0, i, "2026-03-02 00:00:00", None, order_json(oid, "u", "P", 1, 1.0))
            for i, oid in enumerate(["XFAILX-1", "ord-fail-1", "ORD-1"])]
    got = {row.order_id: row.valid for row in r.validate_orders(
        decode_orders(topic_messages(messages(spark, rows)))).collect()}
    assert got == {"XFAILX-1": False, "ord-fail-1": True, "ORD-1": True}


def test_deterministic_handler_laws(spark, small_dir):
    from ordertide.plans.inputs import load_orders

    attempts = r.process_with_retries(spark, r.first_deliveries(load_orders(spark, small_dir)))
    s = r.dlq_stats(attempts).first()
    assert s.total == s.success + s.dlq
    assert attempts.count() == s.total + s.retry_sent
    per = {row.attempt: row for row in r.success_by_attempt(attempts).collect()}
    for n, row in per.items():
        assert row.successes + row.retries + row.dead_lettered == row.attempts
        if n + 1 in per:
            assert per[n + 1].attempts == row.retries
    sched = attempts.filter("route = 'retry'").select(
        (F.unix_micros("due_ts") - F.unix_micros("attempt_ts")).alias("gap"), "delay_s").collect()
    assert all(row.gap == row.delay_s * 1_000_000 for row in sched)
