WITH RECURSIVE {decoded_orders}, {attempts}, {restored_state},
before AS (
  SELECT COALESCE(SUM(CASE WHEN state_key = 'total' THEN value END), 0) AS total,
         COALESCE(SUM(CASE WHEN state_key = 'success' THEN value END), 0) AS success,
         COALESCE(SUM(CASE WHEN state_key = 'retry_sent' THEN value END), 0) AS retry_sent,
         COALESCE(SUM(CASE WHEN state_key = 'dlq' THEN value END), 0) AS dlq
  FROM restored WHERE service = 'orders-dlq' AND state_table = 'dlq_stats'
),
fresh AS (
  SELECT count_if(attempt = 1) AS total, count_if(route = 'success') AS success,
         count_if(route = 'retry') AS retry_sent, count_if(route = 'dlq') AS dlq
  FROM attempts
),
s AS (
  SELECT CAST(b.total AS BIGINT) + f.total AS total, CAST(b.success AS BIGINT) + f.success AS success,
         CAST(b.retry_sent AS BIGINT) + f.retry_sent AS retry_sent, CAST(b.dlq AS BIGINT) + f.dlq AS dlq
  FROM before b, fresh f
)
SELECT CAST(total AS BIGINT) AS total, CAST(success AS BIGINT) AS success, CAST(retry_sent AS BIGINT) AS retry_sent,
       CAST(dlq AS BIGINT) AS dlq,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * success + total) // (2 * total) AS DOUBLE) / 10 END
         AS success_pct
FROM s
