"""Record layouts shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Position of one message in its topic: together these identify a delivery.
POSITION = ["kafka_partition", "kafka_offset"]

# Columns of a landed topic (order, retry and dead-letter topics alike).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Columns of a landed state changelog.
CHANGELOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("state_key", T.StringType()),
    T.StructField("state_value", T.StringType()),
])

# The seven fields of an order message, in their published order.
ORDER_FIELDS = ["order_id", "user_id", "product", "quantity", "price", "retry_count", "error_message"]

# Decoded order row: position, event time and the seven order fields.
ORDER_COLUMNS = ["kafka_partition", "kafka_offset", "event_ts"] + ORDER_FIELDS

# One row per handler attempt of the retry cycle.
ATTEMPT_COLUMNS = (
    ["kafka_partition", "kafka_offset", "attempt"] + ORDER_FIELDS + ["route", "delay_s"]
)

# Route labels of an attempt.
ROUTE_SUCCESS = "success"
ROUTE_RETRY = "retry"
ROUTE_DLQ = "dlq"

# Retry policy defaults: three retries after the first attempt, waits of 2, 4, 8 seconds.
MAX_RETRIES = 3
BACKOFF_BASE = 2
