WITH {decoded_orders}, {decoded:dead_letter_feed:dead},
numbered AS (
  SELECT product, revenue_cents,
         row_number() OVER (PARTITION BY order_id ORDER BY event_ts, kafka_partition, kafka_offset) > 1 AS repeated,
         order_id IN (SELECT order_id FROM dead_orders) AS given_up
  FROM priced
)
SELECT product, SUM(revenue_cents) / 100.0 AS received_revenue,
       COALESCE(SUM(revenue_cents) FILTER (repeated), 0) / 100.0 AS repeated_revenue,
       COALESCE(SUM(revenue_cents) FILTER (NOT repeated AND given_up), 0) / 100.0 AS given_up_revenue,
       COALESCE(SUM(revenue_cents) FILTER (NOT repeated AND NOT given_up), 0) / 100.0 AS net_revenue,
       CAST(count_if(NOT repeated AND NOT given_up) AS BIGINT) AS net_orders
FROM numbered GROUP BY product
