WITH raw AS (
  SELECT kafka_partition, kafka_offset, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM order_feed
),
landed AS (
  SELECT day, CAST(count(*) AS BIGINT) AS messages,
         CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS positions
  FROM raw GROUP BY day
),
rej AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS rejects
  FROM {sql:order_rejects} AS r GROUP BY 1
),
{decoded_orders},
ranked AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY order_id ORDER BY event_ts, kafka_partition, kafka_offset) AS arrival
  FROM orders
),
ord AS (
  SELECT day, CAST(count(*) AS BIGINT) AS orders,
         CAST(count(*) FILTER (WHERE arrival > 1) AS BIGINT) AS resent_orders
  FROM ranked GROUP BY day
)
SELECT l.day, l.messages, l.positions, l.messages - l.positions AS exact_copies,
       COALESCE(r.rejects, 0) AS rejects, COALESCE(o.orders, 0) AS orders,
       COALESCE(o.resent_orders, 0) AS resent_orders
FROM landed l LEFT JOIN rej r USING (day) LEFT JOIN ord o USING (day)
