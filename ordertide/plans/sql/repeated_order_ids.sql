WITH {decoded_orders}
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS deliveries, MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts
FROM orders GROUP BY order_id HAVING COUNT(*) >= 2
