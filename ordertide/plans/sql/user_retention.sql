WITH {decoded_orders},
first_sent AS (
  SELECT user_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week FROM orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, kafka_partition, kafka_offset) = 1
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM first_sent GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS weeks_later, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT user_id) / (SELECT COUNT(*) FROM cohorts c WHERE c.cohort_week = cohorts.cohort_week) AS share
FROM first_sent JOIN cohorts USING (user_id) GROUP BY cohort_week, week
