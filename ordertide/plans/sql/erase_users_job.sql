WITH {decoded_orders}, {decoded:retry_feed:retry}, {decoded:dead_letter_feed:dead},
ids AS (SELECT unnest(['user_500', 'user_1000']) AS id),
messages AS (
  SELECT 'orders' AS topic, kafka_partition, kafka_offset, msg_key, payload FROM order_feed
  UNION ALL SELECT 'orders_retry', kafka_partition, kafka_offset, msg_key, payload FROM retry_feed
  UNION ALL SELECT 'orders_dlq', kafka_partition, kafka_offset, msg_key, payload FROM dead_letter_feed
),
decoded AS (
  SELECT 'orders' AS topic, kafka_partition, kafka_offset, user_id FROM orders
  UNION ALL SELECT 'orders_retry', kafka_partition, kafka_offset, user_id FROM retry_orders
  UNION ALL SELECT 'orders_dlq', kafka_partition, kafka_offset, user_id FROM dead_orders
)
SELECT DISTINCT m.topic, m.kafka_partition, m.kafka_offset
FROM messages m LEFT JOIN decoded d USING (topic, kafka_partition, kafka_offset), ids
WHERE m.msg_key = id OR d.user_id = id
   OR (d.topic IS NULL AND regexp_matches(m.payload, '(^|[^A-Za-z0-9_])' || id || '($|[^A-Za-z0-9_])'))
UNION
SELECT topic, kafka_partition, kafka_offset FROM state_changelog, ids
WHERE regexp_matches(topic, '-(order_count_by_user|m_by_user)-changelog$')
  AND CASE WHEN json_valid(state_key) THEN json_extract_string(state_key, '$') ELSE state_key END = id
