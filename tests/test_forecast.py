"""Hourly order forecasts: accuracy, independence of later orders, and hand-counted values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators.forecast import order_forecast
from ordertide.plans.inputs import load_orders
from tests.util import ts

DAY = ts("2026-03-31 00:00:00")


def _orders(spark, rows):
    return spark.createDataFrame([(p, ts(t)) for p, t in rows], "product string, event_ts timestamp")


def _forecasts(df):
    return {(r.product, r.hour_start.astimezone(dt.timezone.utc).hour): r.forecast for r in df.collect()}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_better_than_yesterday(spark, size, small_dir):
    orders = load_orders(spark, small_dir.replace("sf0.001", size)).select("product", "event_ts").checkpoint()
    found = _forecasts(order_forecast(orders, DAY))

    def counts(day):
        of_day = orders.where((F.col("event_ts") >= F.lit(day)) & (F.col("event_ts") < F.lit(day + dt.timedelta(days=1))))
        return {(r.product, r.hour): r["count"] for r in of_day.groupBy("product", F.hour("event_ts").alias("hour")).count().collect()}

    came, yesterday = counts(DAY), counts(DAY - dt.timedelta(days=1))
    error = sum((came.get(k, 0) - f) ** 2 for k, f in found.items())
    assert error <= 0.65 * sum((came.get(k, 0) - yesterday.get(k, 0)) ** 2 for k in found)


def test_later_orders_change_nothing(spark, small_dir):
    orders = load_orders(spark, small_dir).select("product", "event_ts")
    later = _orders(spark, [("Desk Lamp", "2026-03-31 00:00:00"), ("New", "2026-04-02 10:00:00")] * 50)
    expected = _forecasts(order_forecast(orders, DAY))
    assert _forecasts(order_forecast(orders.union(later).repartition(7), DAY)) == expected
    assert _forecasts(order_forecast(orders.where(F.col("event_ts") < F.lit(DAY)), DAY)) == expected


def test_small_counts(spark):
    rows = [("A", "2026-03-30 05:59:59")] * 3 + [("A", "2026-03-29 05:00:00"), ("Old", "2026-01-01 00:00:00")]
    found = _forecasts(order_forecast(_orders(spark, rows[:4]), DAY))
    assert len(found) == 24 and found["A", 5] == pytest.approx(2.0) and sum(found.values()) == pytest.approx(2.0)
    found = _forecasts(order_forecast(_orders(spark, rows), DAY))
    assert len(found) == 48 and found["Old", 0] == 0
    # All four weeks count now: four recent orders of weight 8, none on the coming day's weekday.
    assert found["A", 5] == pytest.approx(32 / (7 * 15) * 100 / (4 / 7 + 100))


def test_no_orders_and_wrong_start(spark):
    assert order_forecast(_orders(spark, [("A", "2026-03-31 05:00:00")]), DAY).count() == 0
    with pytest.raises(ValueError, match="start of an hour"):
        order_forecast(_orders(spark, []), DAY + dt.timedelta(minutes=1))
