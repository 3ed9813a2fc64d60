"""Orders sent back to a topic are sent once, also after a run that stopped half way."""

from __future__ import annotations

import pytest

from ordertide.operators.resend import SentOnce
from ordertide.plans.resend import redrive_dead_letters_job


def test_second_run_sends_nothing(spark, small_dir, tmp_path):
    sent = redrive_dead_letters_job(spark, small_dir, str(tmp_path))
    assert sent.count() > 0 and redrive_dead_letters_job(spark, small_dir, str(tmp_path)).count() == 0
    topic = spark.read.parquet(str(tmp_path / "topic"))
    assert topic.count() == sent.count() and topic.where("payload not like '%\"retry_count\":0%'").isEmpty()


def test_stopped_run_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    schema = ("topic string, kafka_partition int, kafka_offset long, order_id string, user_id string, product string, quantity long, "
              "price double, retry_count long, error_message string")

    def orders(*offsets):
        return spark.createDataFrame([("orders_dlq", 0, i, f"ORD-{i}", "u", "P", 1, 2.0, 0, "") for i in offsets], schema)

    ledger = SentOnce(spark, str(tmp_path / "ledger"), str(tmp_path / "topic"))
    record = SentOnce._record

    def stops(self, state, run):
        if state == "sent":
            raise RuntimeError("stopped")
        record(self, state, run)

    monkeypatch.setattr(SentOnce, "_record", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ledger.send(orders(1, 2))
    monkeypatch.setattr(SentOnce, "_record", record)
    assert [r.order_id for r in ledger.send(orders(1, 2, 3)).collect()] == ["ORD-3"]
    assert sorted(r.kafka_offset for r in spark.read.parquet(str(tmp_path / "topic")).collect()) == [1, 2, 3]
