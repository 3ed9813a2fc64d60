WITH RECURSIVE {decoded_orders}, {attempts}
SELECT CAST(count_if(attempt = 1) AS BIGINT) AS total, CAST(count_if(route = 'success') AS BIGINT) AS success,
       CAST(count_if(route = 'retry') AS BIGINT) AS retry_sent, CAST(count_if(route = 'dlq') AS BIGINT) AS dlq
FROM attempts
