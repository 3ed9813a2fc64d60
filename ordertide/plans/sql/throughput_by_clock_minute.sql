WITH {decoded_orders}
SELECT strftime(event_ts AT TIME ZONE 'UTC', '%H:%M') AS minute_label, CAST(COUNT(*) AS BIGINT) AS orders
FROM orders GROUP BY 1
