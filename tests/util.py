"""Builders for small landed-topic tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from ordertide.schema import MESSAGE_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def order_json(order_id, user_id, product, quantity, price, **extra) -> str:
    doc = {"order_id": order_id, "user_id": user_id, "product": product, "quantity": quantity, "price": price}
    doc.update(extra)
    return json.dumps(doc)


def messages(spark, rows):
    """rows: (partition, offset, 'YYYY-MM-DD HH:MM:SS', key, payload)."""
    data = [(p, o, ts(t), k, payload) for p, o, t, k, payload in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def six_orders(spark):
    """Six orders spanning a minute boundary, midnight, an empty minute, a marked
    order, a repeated id and a revenue tie."""
    rows = [
        (0, 1, "2024-01-01 23:58:10", None, order_json("ORD-00000001", "user_1", "Laptop", 2, 1000.00)),
        (0, 2, "2024-01-01 23:58:59", None, order_json("ORD-00000002", "user_2", "Phone", 1, 500.50)),
        (0, 3, "2024-01-01 23:59:00", None, order_json("FAIL-00000003", "user_1", "Watch", 3, 200.00)),
        (0, 4, "2024-01-02 00:00:05", None, order_json("ORD-00000004", "user_3", "Tablet", 4, 150.00)),
        (0, 5, "2024-01-02 00:02:30", None, order_json("ORD-00000005", "user_1", "Phone", 2, 250.25)),
        (0, 6, "2024-01-02 23:58:20", None, order_json("ORD-00000002", "user_2", "Phone", 1, 500.50)),
    ]
    return messages(spark, rows)
