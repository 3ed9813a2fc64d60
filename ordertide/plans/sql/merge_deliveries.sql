WITH {decoded:order_feed:first}, {decoded:retry_feed:retried}
SELECT 'orders' AS source, kafka_partition, kafka_offset, event_ts, order_id, user_id, product, quantity, price,
       retry_count, error_message FROM first_orders
UNION ALL
SELECT 'retry', kafka_partition, kafka_offset, event_ts, order_id, user_id, product, quantity, price,
       retry_count, error_message FROM retried_orders
