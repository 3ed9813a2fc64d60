WITH {decoded_orders}
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, product, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT user_id) AS buyers, CAST(SUM(revenue_cents) AS DOUBLE) / 100 AS revenue
FROM priced GROUP BY ALL
