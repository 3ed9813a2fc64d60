WITH RECURSIVE {decoded_orders}, {attempts},
s AS (SELECT CAST(count_if(attempt = 1) AS BIGINT) AS total, CAST(count_if(route = 'success') AS BIGINT) AS success,
             CAST(count_if(route = 'retry') AS BIGINT) AS retry_sent, CAST(count_if(route = 'dlq') AS BIGINT) AS dlq
      FROM attempts)
SELECT total, success, retry_sent, dlq,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * success + total) // (2 * total) AS DOUBLE) / 10 END
         AS success_pct
FROM s
