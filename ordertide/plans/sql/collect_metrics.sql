WITH {decoded_orders}
SELECT 'global' AS grain, CAST(NULL AS VARCHAR) AS group_key, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(revenue_cents), 0) AS DOUBLE) / 100 AS revenue FROM priced
UNION ALL
SELECT 'user', user_id, COUNT(*), CAST(SUM(revenue_cents) AS DOUBLE) / 100 FROM priced GROUP BY user_id
UNION ALL
SELECT 'product', product, COUNT(*), CAST(SUM(revenue_cents) AS DOUBLE) / 100 FROM priced GROUP BY product
UNION ALL
SELECT 'minute', strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), COUNT(*),
       CAST(SUM(revenue_cents) AS DOUBLE) / 100 FROM priced GROUP BY 2
