WITH {restored_state},
sums AS (
  SELECT kafka_partition,
         COALESCE(SUM(value) FILTER (state_table = 'm_global' AND state_key = 'total_orders'), 0) AS total_orders,
         COALESCE(SUM(value) FILTER (state_table = 'm_by_user'), 0) AS user_orders,
         COALESCE(SUM(value) FILTER (state_table = 'm_prod_cnt'), 0) AS product_orders,
         COALESCE(SUM(value) FILTER (state_table = 'm_thru'), 0) AS minute_orders,
         COALESCE(SUM(value) FILTER (state_table = 'm_global' AND state_key = 'total_revenue'), 0) AS total_revenue,
         COALESCE(SUM(value) FILTER (state_table = 'm_by_prod'), 0) AS product_revenue
  FROM entries WHERE service = 'orders-metrics' AND value IS NOT NULL GROUP BY kafka_partition
)
SELECT *, total_orders = user_orders AND total_orders = product_orders AND total_orders = minute_orders
          AND abs(total_revenue - product_revenue) < 0.005 AS consistent
FROM sums
