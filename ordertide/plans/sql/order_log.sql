WITH {decoded_orders}
SELECT kafka_partition, kafka_offset, order_id, product, quantity, CAST(revenue_cents AS DOUBLE) / 100 AS revenue,
       CAST(COUNT(*) OVER (PARTITION BY user_id ORDER BY event_ts, kafka_partition, kafka_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS user_order_no,
       CAST(ROW_NUMBER() OVER (ORDER BY event_ts, kafka_partition, kafka_offset) AS BIGINT) AS order_no,
       printf('%s: %d of %s, revenue %.2f, order no. %d of %s', order_id, quantity, product,
              CAST(revenue_cents AS DOUBLE) / 100,
              COUNT(*) OVER (PARTITION BY user_id ORDER BY event_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), user_id) AS line
FROM priced
