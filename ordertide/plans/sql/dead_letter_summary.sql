WITH {decoded:dead_letter_feed:dead}
SELECT error_message, CAST(COUNT(*) AS BIGINT) AS dead_letters, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       MAX(retry_count) AS max_retry_count
FROM dead_orders GROUP BY error_message
