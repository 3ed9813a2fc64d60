WITH {decoded_orders},
j AS (SELECT *, contains(order_id, 'FAIL') AS invalid,
             CAST('0x' || substr(md5(order_id || ':' || CAST(retry_count AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS draw
      FROM orders)
SELECT kafka_partition, kafka_offset, order_id, invalid OR draw < 40 AS failed,
       CASE WHEN invalid OR draw < 40 THEN retry_count + 1 ELSE retry_count END AS retry_count,
       CASE WHEN invalid THEN 'failure marker in order id ' || order_id
            WHEN draw < 40 THEN 'no confirmation received for this order' ELSE error_message END AS error_message
FROM j
