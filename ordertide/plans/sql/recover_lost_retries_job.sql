WITH {decoded_orders}, {decoded:retry_feed:retry}, {decoded:dead_letter_feed:dead},
messages AS (
  SELECT 'orders' AS topic, * FROM orders UNION ALL BY NAME SELECT 'orders_retry' AS topic, * FROM retry_orders
),
latest AS (
  SELECT *, bool_or(topic = 'orders_retry' OR event_ts >= (SELECT min(event_ts) FROM retry_orders)) OVER (PARTITION BY order_id) AS served
  FROM messages
  WHERE contains(order_id, 'FAIL')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT topic, kafka_partition, kafka_offset, order_id, user_id, product, quantity, price, retry_count, error_message
FROM latest
WHERE served AND order_id NOT IN (SELECT order_id FROM dead_orders)
