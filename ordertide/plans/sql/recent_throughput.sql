WITH {decoded_orders},
b AS (SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AS minute_start, CAST(COUNT(*) AS BIGINT) AS orders
      FROM orders GROUP BY 1)
SELECT * FROM (SELECT * FROM b ORDER BY minute_start DESC LIMIT 15) ORDER BY minute_start
