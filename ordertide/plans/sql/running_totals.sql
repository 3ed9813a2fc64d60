WITH {decoded_orders},
r AS (
  SELECT kafka_partition, kafka_offset,
         COUNT(*) OVER w AS n, SUM(revenue_cents) OVER w AS c
  FROM priced
  WINDOW w AS (ORDER BY event_ts, kafka_partition, kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT kafka_partition, kafka_offset, CAST(n AS BIGINT) AS order_no, CAST(c AS DOUBLE) / 100 AS cum_revenue,
       CAST(c AS DOUBLE) / (n * 100.0) AS cum_avg
FROM r
