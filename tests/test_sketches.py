"""Sketch estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

from ordertide.operators import metrics as m
from ordertide.operators import sketches
from ordertide.plans.inputs import load_orders


def test_heavy_users_bounds(spark, medium_dir):
    orders = load_orders(spark, medium_dir)
    n = m.total_orders(orders).first().orders
    exact = {r.user_id: r.orders for r in m.orders_by_user(orders).collect()}
    got = {r.user_id: r.orders_estimate for r in sketches.approx_heavy_users(orders).collect()}
    for user, count in exact.items():
        if count >= 0.01 * n:
            assert user in got
        if count < 0.009 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.001 * n


def test_distinct_users_estimate(spark, medium_dir):
    orders = load_orders(spark, medium_dir)
    exact = m.distinct_users(orders).first().users
    est = sketches.approx_distinct_users(orders).first().users_estimate
    assert abs(est - exact) <= 0.02 * exact
