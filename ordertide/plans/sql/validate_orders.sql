WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, order_id, NOT contains(order_id, 'FAIL') AS valid,
       CASE WHEN contains(order_id, 'FAIL') THEN 'failure marker in order id ' || order_id END AS error
FROM orders
