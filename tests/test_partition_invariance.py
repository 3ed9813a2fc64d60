"""One input partition or many, one range or many: the same rows."""

from __future__ import annotations

import pytest

from ordertide.operators import metrics as m
from ordertide.operators import running as rn
from ordertide.plans.inputs import load_orders


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def orders(spark, odd_dir):
    return load_orders(spark, odd_dir).cache()


@pytest.mark.parametrize("operator", [
    lambda o: m.metrics_rows(m.collect_metrics(o)),
    lambda o: m.product_metrics(m.orders_by_product(o), m.revenue_cents_by_product(o)),
    lambda o: m.top_products(m.revenue_cents_by_product(o), 3),
    lambda o: m.throughput_by_clock_minute(o),
])
def test_grouped_results_ignore_partitioning(orders, operator):
    assert _rows(operator(orders.coalesce(1))) == _rows(operator(orders.repartition(7)))


def test_running_values_ignore_ranges(orders):
    cols = ["kafka_partition", "kafka_offset", "order_no", "cum_revenue_cents"]
    one = rn.running_totals(orders.coalesce(1), ranges=1).select(*cols)
    many = rn.running_totals(orders.repartition(7), ranges=9).select(*cols)
    assert _rows(one) == _rows(many)
    cols = ["kafka_partition", "kafka_offset", "user_order_no"]
    one = rn.running_user_orders(orders.coalesce(1), ranges=1).select(*cols)
    many = rn.running_user_orders(orders.repartition(7), ranges=9).select(*cols)
    assert _rows(one) == _rows(many)
