WITH {decoded:retry_feed:retry},
pairs AS (
  SELECT m.kafka_partition, m.kafka_offset, m.order_id, m.retry_count, m.event_ts,
         MAX(p.event_ts) AS pred_ts
  FROM retry_orders m JOIN retry_orders p
    ON p.order_id = m.order_id AND p.retry_count = m.retry_count - 1 AND p.event_ts <= m.event_ts
  WHERE m.retry_count >= 2
  GROUP BY ALL
)
SELECT kafka_partition, kafka_offset, order_id, retry_count,
       (epoch_us(event_ts) - epoch_us(pred_ts)) / 1000000.0 AS gap_s,
       CAST(pow(2, retry_count) AS BIGINT) AS required_s,
       (epoch_us(event_ts) - epoch_us(pred_ts)) / 1000000.0 >= pow(2, retry_count) AS ok
FROM pairs
