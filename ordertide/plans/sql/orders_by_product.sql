WITH {decoded_orders}
SELECT product, CAST(COUNT(*) AS BIGINT) AS orders FROM orders GROUP BY product
