WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, broker_ts FROM order_feed),
w AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
    max(broker_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before_ts
  FROM m
)
SELECT kafka_partition, kafka_offset, broker_ts, newest_before_ts,
  CAST(epoch_us(newest_before_ts) - epoch_us(broker_ts) AS DOUBLE) / 1000000.0 AS lateness_s
FROM w
WHERE newest_before_ts > broker_ts
