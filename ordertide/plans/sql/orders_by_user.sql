WITH {decoded_orders}
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS orders FROM orders GROUP BY user_id
