WITH {decoded_orders}
SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute_start, CAST(COUNT(*) AS BIGINT) AS orders
FROM orders GROUP BY 1
