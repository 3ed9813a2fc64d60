WITH {decoded_orders},
p AS (SELECT product, COUNT(*) AS n, SUM(revenue_cents) AS c FROM priced GROUP BY product),
t AS (SELECT COALESCE(SUM(n), 0) AS n, COALESCE(SUM(c), 0) AS c, COUNT(*) AS products FROM p),
b AS (SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute_start, COUNT(*) AS orders
      FROM orders GROUP BY 1 ORDER BY 1 DESC LIMIT 12)
SELECT 'card' AS panel, 'total_orders' AS label, CAST(n AS DOUBLE) AS value FROM t
UNION ALL SELECT 'card', 'total_revenue', CAST(c AS DOUBLE) / 100 FROM t
UNION ALL SELECT 'card', 'avg_order_value',
  CASE WHEN n = 0 THEN 0.0 ELSE CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 END FROM t
UNION ALL SELECT 'card', 'products', CAST(products AS DOUBLE) FROM t
UNION ALL SELECT 'product_revenue', product, CAST(c AS DOUBLE) / 100 FROM p
UNION ALL SELECT 'user_orders', user_id, CAST(COUNT(*) AS DOUBLE) FROM orders GROUP BY user_id
UNION ALL SELECT 'throughput', strftime(minute_start, '%Y-%m-%d %H:%M'), CAST(orders AS DOUBLE) FROM b
