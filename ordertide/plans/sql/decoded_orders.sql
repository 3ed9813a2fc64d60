-- Accepted orders of order_feed, one row per position, decoded by the strict
-- order schema; price_cents is the unit price rounded half away from zero.
orders AS (
  SELECT kafka_partition, kafka_offset, event_ts,
         json_extract_string(payload, '$.order_id') AS order_id,
         json_extract_string(payload, '$.user_id') AS user_id,
         json_extract_string(payload, '$.product') AS product,
         CAST(json_extract(payload, '$.quantity') AS BIGINT) AS quantity,
         CAST(json_extract(payload, '$.price') AS DOUBLE) AS price,
         COALESCE(CAST(json_extract(payload, '$.retry_count') AS BIGINT), 0) AS retry_count,
         COALESCE(json_extract_string(payload, '$.error_message'), '') AS error_message,
         CAST(ROUND(CAST(json_extract_string(payload, '$.price') AS DECIMAL(38, 10)), 2) * 100 AS BIGINT)
           AS price_cents
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, broker_ts AS event_ts, payload
        FROM {feed}) m
  WHERE json_valid(payload)
    AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.order_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND json_type(payload, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND json_type(payload, '$.product') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT')
    AND json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND COALESCE(json_type(payload, '$.retry_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND COALESCE(json_type(payload, '$.error_message'), 'NULL') IN ('NULL', 'VARCHAR')
),
priced AS (
  SELECT *, price_cents * quantity AS revenue_cents FROM orders
)
