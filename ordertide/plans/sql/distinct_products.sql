WITH {decoded_orders}
SELECT CAST(COUNT(DISTINCT product) AS BIGINT) AS products FROM orders
