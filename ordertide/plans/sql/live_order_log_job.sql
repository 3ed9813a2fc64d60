-- The values once the whole feed has landed as one file.
WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, order_id, user_id, CAST(revenue_cents AS DOUBLE) / 100 AS revenue,
       COUNT(*) OVER w AS order_no, COUNT(*) OVER (PARTITION BY user_id ORDER BY event_ts, kafka_partition, kafka_offset) AS user_order_no,
       CAST(SUM(revenue_cents) OVER w AS DOUBLE) / 100 AS cum_revenue,
       CAST(SUM(revenue_cents) OVER w AS DOUBLE) / (COUNT(*) OVER w * 100.0) AS cum_avg
FROM priced
WINDOW w AS (ORDER BY event_ts, kafka_partition, kafka_offset)
