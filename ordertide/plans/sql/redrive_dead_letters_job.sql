WITH {decoded:dead_letter_feed:dead}
SELECT kafka_partition, kafka_offset, order_id, user_id, product, quantity, price,
       CAST(0 AS BIGINT) AS retry_count, '' AS error_message
FROM dead_orders
WHERE NOT contains(order_id, 'FAIL')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
