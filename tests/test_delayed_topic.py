"""Delayed messages come when they are due: none early, none twice, none left out."""

from __future__ import annotations

import datetime as dt

import pytest

from ordertide.sources.delayed import DelayedTopic
from tests.util import ts


def test_messages_come_once_and_never_early(spark, tmp_path):
    start = ts("2026-03-01 23:59:50")
    due = {i: start + dt.timedelta(seconds=i) for i in range(0, 130, 5)}
    topic = DelayedTopic(spark, str(tmp_path / "topic"))
    topic.append(spark.createDataFrame(list(due.items()), "id long, due_ts timestamp"))
    seen, last = [], None
    for seconds in (-1, 0, 9, 10, 70, 70, 200):
        clock = start + dt.timedelta(seconds=seconds)
        got = [r.id for r in topic.due(clock, last).collect()]
        assert sorted(got) == [i for i, t in due.items() if t <= clock and (last is None or t > last)]
        seen, last = seen + got, clock
    assert sorted(seen) == sorted(due)
    assert topic.due(None).count() == 0


def test_only_due_days_are_read(spark, tmp_path):
    topic = DelayedTopic(spark, str(tmp_path / "topic"))
    topic.append(spark.createDataFrame([(d, ts(f"2026-03-{d:02} 10:00:30")) for d in range(1, 31)], "id long, due_ts timestamp"))
    read = topic.due(ts("2026-03-05 10:00:40"), ts("2026-03-04 10:00:40"))
    assert [r.id for r in read.collect()] == [5]
    assert "PartitionFilters: [isnotnull(due_day" in read._jdf.queryExecution().executedPlan().toString()


def test_message_without_due_time_is_refused(spark, tmp_path):
    with pytest.raises(Exception, match="no due_ts"):
        DelayedTopic(spark, str(tmp_path / "topic")).append(spark.createDataFrame([(1, None)], "id long, due_ts timestamp"))
