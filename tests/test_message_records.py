"""Field profiles of messages, and the erasure of users' records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertide.operators.erasure import mark_messages, mark_state
from ordertide.operators.message_schema import json_members, message_schema_profile
from ordertide.plans.erasure import erase_users_job
from ordertide.plans.inputs import STATE_CHANGELOG, TOPICS
from ordertide.sources.topics import table_path, topic_messages
from tests.util import messages, order_json


@pytest.mark.parametrize("payload, members", [
    (None, None), ("", None), ("[1]", None), ('{"a":1} x', None), ('{"a":NaN}', None), ("[" * 200_000, None), (" {} ", []),
    ('{"a":1,"a":2,"a":"x"}', [("a", "integer"), ("a", "string")]),
    ('{"a":-0,"b":5.0,"c":1e2,"d":' + "9" * 5000 + "}", [("a", "integer"), ("b", "number"), ("c", "number"), ("d", "integer")]),
    ('{"a":true,"A":null,"a ":{"x":1},"\\u0061b":[{}]}', [("A", "null"), ("a", "boolean"), ("a ", "object"), ("ab", "array")]),
    ('{"\\ud800":1}', [("?", "integer")]),
])
def test_json_members(payload, members):
    assert json_members(payload) == members


def test_profile_counts_messages_once(spark):
    rows = [
        (0, 1, "2026-01-01 00:00:00", None, '{"a":1,"b":"x"}'), (0, 1, "2026-01-01 00:00:00", None, '{"a":1,"b":"x"}'),
        (0, 2, "2026-01-02 00:00:00", None, '{"b":"y", "a":2, "a":3}'), (1, 1, "2026-01-03 00:00:00", None, '{"a":1.5}'),
        (1, 2, "2026-01-04 00:00:00", None, "{}"), (1, 3, "2026-01-05 00:00:00", None, None), (1, 4, "2026-01-05 00:00:00", None, "{"),
    ]
    profile = message_schema_profile(topic_messages(messages(spark, rows)).withColumn("topic", F.lit("t")))
    found = {(r.field, r.json_type): (r.messages, r.objects, r.first_ts.day, r.last_ts.day) for r in profile.collect()}
    assert found == {("a", "integer"): (2, 4, 1, 2), ("b", "string"): (2, 4, 1, 2), ("a", "number"): (1, 4, 3, 3)}
    assert message_schema_profile(topic_messages(messages(spark, [])).withColumn("topic", F.lit("t"))).count() == 0


def test_which_messages_belong_to_a_user(spark):
    mine, other = (order_json("O", user, "user_5", 1, 2.0) for user in ("user_5", "user_50"))
    time = "2026-01-01 00:00:00"
    rows = [
        (0, 1, time, None, mine), (0, 2, time, "user_5", other), (0, 3, time, "user_50", other), (0, 4, time, None, mine[:-1]),
        (0, 5, time, None, other[:-1].replace('"user_5"', "0")), (0, 6, time, None, None), (0, 7, time, "user_5", None),
        (0, 8, time, None, "-user_5"), (0, 9, time, None, "xuser_5 user_5_"), (0, 10, time, None, mine.replace("user_5", "user\\u005f5")),
        (0, 11, time, None, "a.b"), (0, 12, time, None, "axb"),
    ]
    raw = messages(spark, rows).withColumn("reason", F.lit("an extra column"))
    marked = mark_messages(raw, ["user_5", "a.b"])
    assert marked.select("record.*").columns == raw.columns
    assert sorted(r.record.kafka_offset for r in marked.where("erase").collect()) == [1, 2, 4, 7, 8, 10, 11]


def test_which_state_belongs_to_a_user(spark):
    rows = [
        ("s-m_by_user-changelog", '"user_5"'), ("s-t-order_count_by_user-changelog", '"user_5"'), ("s-m_by_user-changelog", '"user_50"'),
        ("s-m_by_prod-changelog", '"user_5"'), ("m_by_user", '"user_5"'), ("s-m_by_user-changelog", None),
    ]
    marked = mark_state(spark.createDataFrame(rows, "topic string, state_key string"), ["user_5"])
    assert [r.erase for r in marked.collect()] == [True, True, False, False, False, False]


def test_erased_tables_keep_all_other_records(spark, odd_dir, tmp_path):
    out = str(tmp_path / "clean")
    erased = erase_users_job(spark, odd_dir, out_dir=out)
    assert erased.count() > 0
    for name in [*TOPICS, STATE_CHANGELOG]:
        before, after = (spark.read.parquet(table_path(folder, name)) for folder in (odd_dir, out))
        topic = F.lit(TOPICS[name]) if name in TOPICS else F.col("topic")
        kept = before.withColumn("topic", topic).join(erased, ["topic", "kafka_partition", "kafka_offset"], "left_anti").select(before.columns)
        assert after.schema == before.schema and kept.exceptAll(after).isEmpty() and after.exceptAll(kept).isEmpty()
    assert erase_users_job(spark, out, out_dir=str(tmp_path / "again")).isEmpty()


def test_choosing_marked_messages_decodes_them_once(spark):
    """A filter that moves below the decoding repeats it for every rule that the filter names."""
    marked = mark_messages(messages(spark, [(0, 1, "2026-03-02 00:00:00", None, "{broken user_1")]), ["user_1"])

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    assert parses(marked.where("not erase")) == parses(marked) > 0
    assert marked.where("erase").count() == 1
