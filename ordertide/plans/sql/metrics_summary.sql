WITH {decoded_orders},
t AS (SELECT COUNT(*) AS n, COALESCE(SUM(revenue_cents), 0) AS c FROM priced)
SELECT CAST(n AS BIGINT) AS total_orders,
       CAST(c AS DOUBLE) / 100 AS total_revenue,
       CASE WHEN n = 0 THEN 0.0
            ELSE CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_order_value,
       TIMESTAMP '2026-04-01 00:00:00' AS as_of
FROM t
