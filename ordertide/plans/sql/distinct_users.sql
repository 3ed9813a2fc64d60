WITH {decoded_orders}
SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users FROM orders
