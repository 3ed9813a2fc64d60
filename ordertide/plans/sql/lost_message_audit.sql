WITH {decoded_orders}, {decoded:retry_feed:retry}, {decoded:dead_letter_feed:dead},
later AS (
  SELECT 'orders_retry' AS topic, * FROM retry_orders UNION ALL SELECT 'orders_dlq', * FROM dead_orders
)
SELECT topic, kafka_partition, kafka_offset, event_ts, order_id, retry_count
FROM later l
WHERE retry_count >= 1
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = l.order_id AND o.retry_count = l.retry_count - 1)
  AND NOT EXISTS (SELECT 1 FROM retry_orders r WHERE r.order_id = l.order_id AND r.retry_count = l.retry_count - 1)
