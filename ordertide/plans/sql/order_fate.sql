WITH {decoded:retry_feed:retry}, {decoded:dead_letter_feed:dead},
both_topics AS (
  SELECT order_id, retry_count, error_message, event_ts, kafka_partition, kafka_offset, FALSE AS dead FROM retry_orders
  UNION ALL
  SELECT order_id, retry_count, error_message, event_ts, kafka_partition, kafka_offset, TRUE FROM dead_orders
)
SELECT order_id, CAST(count_if(NOT dead) AS BIGINT) AS retry_messages,
       MAX(CASE WHEN NOT dead THEN retry_count END) AS max_retry_count,
       bool_or(dead) AS dead_lettered,
       arg_max(error_message, (event_ts, CAST(dead AS INTEGER), kafka_partition, kafka_offset)) AS last_error
FROM both_topics GROUP BY order_id
