WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, broker_ts AS event_ts, payload FROM order_feed),
t AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.order_id'), 'NULL') END AS t_order_id,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.user_id'), 'NULL') END AS t_user_id,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.product'), 'NULL') END AS t_product,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.quantity'), 'NULL') END AS t_quantity,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.price'), 'NULL') END AS t_price,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.retry_count'), 'NULL') END AS t_retry,
    CASE WHEN json_valid(payload) THEN COALESCE(json_type(payload, '$.error_message'), 'NULL') END AS t_error
  FROM m
),
r AS (
  SELECT kafka_partition, kafka_offset, event_ts, payload,
    CASE
      WHEN payload IS NULL THEN 'null payload'
      WHEN trim(payload) = '' THEN 'empty payload'
      WHEN NOT json_valid(payload) THEN 'malformed JSON'
      WHEN kind <> 'OBJECT' THEN 'payload is not a JSON object'
      WHEN t_order_id = 'NULL' THEN 'missing or null field: order_id'
      WHEN t_user_id = 'NULL' THEN 'missing or null field: user_id'
      WHEN t_product = 'NULL' THEN 'missing or null field: product'
      WHEN t_quantity = 'NULL' THEN 'missing or null field: quantity'
      WHEN t_price = 'NULL' THEN 'missing or null field: price'
      WHEN t_order_id NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'order_id is not a string or integer'
      WHEN t_user_id NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'user_id is not a string or integer'
      WHEN t_product NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'product is not a string or integer'
      WHEN t_quantity NOT IN ('BIGINT', 'UBIGINT') THEN 'quantity is not a JSON integer'
      WHEN t_price NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'price is not a JSON number'
      WHEN t_retry NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'retry_count is not a JSON integer'
      WHEN t_error NOT IN ('NULL', 'VARCHAR') THEN 'error_message is not a JSON string'
    END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
