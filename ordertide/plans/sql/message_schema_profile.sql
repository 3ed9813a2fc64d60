WITH m AS (
  SELECT DISTINCT 'orders' AS topic, kafka_partition, kafka_offset, broker_ts, payload FROM order_feed
  UNION ALL SELECT DISTINCT 'orders_retry', kafka_partition, kafka_offset, broker_ts, payload FROM retry_feed
  UNION ALL SELECT DISTINCT 'orders_dlq', kafka_partition, kafka_offset, broker_ts, payload FROM dead_letter_feed
),
docs AS (SELECT *, row_number() OVER () AS id FROM m WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END),
members AS (
  SELECT DISTINCT d.id, d.topic, d.broker_ts, e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                     WHEN 'DOUBLE' THEN 'number' ELSE lower(e.type) END AS json_type
  FROM docs d, json_each(d.payload) e
)
SELECT topic, field, json_type, COUNT(*) AS messages, (SELECT COUNT(*) FROM docs d WHERE d.topic = members.topic) AS objects,
       MIN(broker_ts) AS first_ts, MAX(broker_ts) AS last_ts
FROM members GROUP BY topic, field, json_type
