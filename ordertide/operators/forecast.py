"""Hourly order forecasts from the recent past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How much an order counts by its age in weeks; older ones do not change a forecast.
WEEK_WEIGHTS = (8, 4, 2, 1)
# Orders of the average weekday mixed into the weekday's own count, so that few orders do not sway it.
WEEKDAY_PRIOR = 100

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def order_forecast(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``product, hour_start, forecast``: expected orders in each of the 24 hours from ``as_of`` on.

    A forecast is the product's weighted mean of the same hour over the last four weeks,
    times how busy all products together are on the coming day's weekday.  Days before
    the first order do not count as days without orders.  Each product ordered before
    ``as_of`` gets 24 rows, with 0 where it had no order in that hour for four weeks.

    ``as_of`` is the start of an hour and carries its time zone.  Later orders are ignored.
    All that depends on the orders is counted in integers, so the same orders give
    the same forecasts in any order of rows.
    """
    start = round(as_of.timestamp() * 1_000_000)
    if as_of.tzinfo is None or start % _HOUR:
        raise ValueError(f"as_of must be the start of an hour with a time zone: {as_of}")

    # Days are counted back from as_of: day 0 ends there, and day 6 has the coming day's weekday.
    before = F.lit(start) - F.unix_micros("event_ts")
    age = F.floor((before - 1) / _DAY)
    week = F.floor(age / 7)
    weight = F.coalesce(*[F.when(week == i, F.lit(w)) for i, w in enumerate(WEEK_WEIGHTS)], F.lit(0))
    recent = age < 7 * len(WEEK_WEIGHTS)
    counts = orders.where(before > 0).groupBy("product", F.floor(F.pmod(-before, F.lit(_DAY)) / _HOUR).cast("int").alias("hour")).agg(
        F.sum(weight).alias("weighted"), F.count_if(recent).alias("orders"),
        F.count_if(recent & (F.pmod(age, F.lit(7)) == 6)).alias("same_weekday"), F.max(age).alias("oldest")).checkpoint()

    total = counts.agg(F.sum("orders").alias("orders"), F.sum("same_weekday").alias("same_weekday"), F.max("oldest").alias("oldest")).first()
    days = min((total.oldest or 0) + 1, 7 * len(WEEK_WEIGHTS))
    weighted_days = sum(WEEK_WEIGHTS[day // 7] for day in range(days))
    usual = (total.orders or 0) / days * (days // 7)
    weekday = ((total.same_weekday or 0) + WEEKDAY_PRIOR) / (usual + WEEKDAY_PRIOR)

    hours = counts.groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("hour", "weighted"))).alias("by_hour"))
    return hours.select("product", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "product", F.timestamp_micros(F.lit(start) + F.col("hour").cast("long") * _HOUR).alias("hour_start"),
        (F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0)) * F.lit(weekday / weighted_days)).alias("forecast"))
