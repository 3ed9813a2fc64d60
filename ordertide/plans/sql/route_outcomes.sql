WITH {decoded_orders},
j AS (SELECT *, contains(order_id, 'FAIL')
                OR CAST('0x' || substr(md5(order_id || ':' || CAST(retry_count AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 40
                AS failed
      FROM orders)
SELECT kafka_partition, kafka_offset, order_id,
       CASE WHEN failed THEN retry_count + 1 ELSE retry_count END AS retry_count,
       CASE WHEN NOT failed THEN 'success' WHEN retry_count + 1 <= 3 THEN 'retry' ELSE 'dlq' END AS route
FROM j
