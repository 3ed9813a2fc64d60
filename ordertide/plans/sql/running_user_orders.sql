WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, user_id,
       CAST(COUNT(*) OVER (PARTITION BY user_id ORDER BY event_ts, kafka_partition, kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS user_order_no
FROM orders
