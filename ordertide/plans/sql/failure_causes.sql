WITH {decoded:retry_feed:retry}, {decoded:dead_letter_feed:dead},
failed AS (
  SELECT order_id, event_ts, error_message, FALSE AS dead FROM retry_orders
  UNION ALL SELECT order_id, event_ts, error_message, TRUE FROM dead_orders
),
named AS (
  SELECT order_id, date_trunc('hour', event_ts) AS hour_start, dead,
         COALESCE(list_filter(string_split(error_message, chr(10)), lambda x: x <> '')[-1], '') AS line
  FROM failed
)
SELECT CASE WHEN order_id = '' THEN line ELSE replace(line, order_id, '<id>') END AS cause, hour_start,
       CAST(count_if(NOT dead) AS BIGINT) AS retries, CAST(count_if(dead) AS BIGINT) AS dead_letters,
       COUNT(DISTINCT order_id) AS orders
FROM named GROUP BY ALL
