WITH {decoded_orders}, {restored_state},
deltas AS (
  SELECT 'orders-base' AS service, 'order_count_by_user' AS state_table, user_id AS state_key,
         CAST(COUNT(*) AS DOUBLE) AS value FROM priced GROUP BY user_id
  UNION ALL SELECT 'orders-metrics', 'm_by_user', user_id, COUNT(*) FROM priced GROUP BY user_id
  UNION ALL SELECT 'orders-metrics', 'm_by_prod', product, SUM(revenue_cents) / 100.0 FROM priced GROUP BY product
  UNION ALL SELECT 'orders-metrics', 'm_prod_cnt', product, COUNT(*) FROM priced GROUP BY product
  UNION ALL SELECT 'orders-metrics', 'm_thru', strftime(event_ts AT TIME ZONE 'UTC', '%H:%M'), COUNT(*)
            FROM priced GROUP BY 3
  UNION ALL SELECT 'orders-base', 'total_revenue', 'all', SUM(revenue_cents) / 100.0 FROM priced HAVING COUNT(*) > 0
  UNION ALL SELECT 'orders-metrics', 'm_global', 'total_orders', COUNT(*) FROM priced HAVING COUNT(*) > 0
  UNION ALL SELECT 'orders-metrics', 'm_global', 'total_revenue', SUM(revenue_cents) / 100.0 FROM priced
            HAVING COUNT(*) > 0
  UNION ALL SELECT 'orders-metrics', 'm_global', 'avg_order_value', 0.0 FROM priced HAVING COUNT(*) > 0
),
combined AS (
  SELECT service, state_table, state_key, SUM(value) AS value FROM (
    SELECT * FROM restored WHERE service IN ('orders-base', 'orders-metrics')
    UNION ALL SELECT * FROM deltas) GROUP BY ALL
),
totals AS (
  SELECT service, SUM(CASE WHEN state_key = 'total_revenue' THEN value END) AS rev,
         SUM(CASE WHEN state_key = 'total_orders' THEN value END) AS cnt
  FROM combined WHERE state_table = 'm_global' GROUP BY service
)
SELECT c.service, c.state_table, c.state_key,
       CASE WHEN c.state_table = 'm_global' AND c.state_key = 'avg_order_value'
            THEN CASE WHEN t.cnt > 0 THEN COALESCE(t.rev, 0) / t.cnt ELSE 0.0 END
            ELSE c.value END AS value
FROM combined c LEFT JOIN totals t USING (service)
