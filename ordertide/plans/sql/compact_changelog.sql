WITH cl AS (SELECT DISTINCT * FROM state_changelog),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, state_key ORDER BY kafka_offset DESC) AS rn
    FROM cl) WHERE rn = 1
)
SELECT topic, kafka_partition, kafka_offset, broker_ts, state_key, state_value
FROM latest WHERE state_value IS NOT NULL
