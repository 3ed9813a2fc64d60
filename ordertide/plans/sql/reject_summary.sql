SELECT reason, CAST(count(*) AS BIGINT) AS messages, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM {sql:order_rejects} AS r
GROUP BY reason
