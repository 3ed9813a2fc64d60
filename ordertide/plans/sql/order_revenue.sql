WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, order_id, quantity, price,
       CAST(revenue_cents AS DOUBLE) / 100 AS revenue
FROM priced
