-- Every attempt of every accepted order with the stand-in handler: an id
-- containing FAIL always fails; otherwise the attempt fails when the MD5 draw
-- of 'order_id:retry_count' is below 40.  Limit 3 retries, delays 2^count.
pending AS (
  SELECT kafka_partition, kafka_offset, CAST(1 AS BIGINT) AS attempt, event_ts, order_id, user_id, product,
         quantity, price, retry_count AS c, error_message AS e
  FROM orders
  UNION ALL
  SELECT kafka_partition, kafka_offset, attempt + 1, event_ts, order_id, user_id, product, quantity, price,
         c + 1,
         CASE WHEN contains(order_id, 'FAIL') THEN 'failure marker in order id ' || order_id
              ELSE 'no confirmation received for this order' END
  FROM pending
  WHERE (contains(order_id, 'FAIL')
         OR CAST('0x' || substr(md5(order_id || ':' || CAST(c AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 40)
    AND c + 1 <= 3
),
judged AS (
  SELECT *, (contains(order_id, 'FAIL')
             OR CAST('0x' || substr(md5(order_id || ':' || CAST(c AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 40)
            AS failed
  FROM pending
),
attempts AS (
  SELECT kafka_partition, kafka_offset, attempt, order_id, user_id, product, quantity, price,
         CASE WHEN failed THEN c + 1 ELSE c END AS retry_count,
         CASE WHEN failed THEN
           CASE WHEN contains(order_id, 'FAIL') THEN 'failure marker in order id ' || order_id
                ELSE 'no confirmation received for this order' END
           ELSE e END AS error_message,
         CASE WHEN NOT failed THEN 'success' WHEN c + 1 <= 3 THEN 'retry' ELSE 'dlq' END AS route,
         CASE WHEN failed AND c + 1 <= 3 THEN CAST(pow(2, c + 1) AS BIGINT) END AS delay_s
  FROM judged
)
