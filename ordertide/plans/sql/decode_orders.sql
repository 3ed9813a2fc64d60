WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, event_ts, order_id, user_id, product, quantity, price,
       retry_count, error_message
FROM orders
