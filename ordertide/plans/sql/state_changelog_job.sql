-- The last value of every key that an order updated, shard by shard.
WITH {decoded_orders}, {restored_state},
updates AS (
  SELECT kafka_partition, unnest([
    {'t': 'orders-base-order_count_by_user', 'k': user_id, 'v': 1.0::DOUBLE},
    {'t': 'orders-base-total_revenue', 'k': 'all', 'v': revenue_cents / 100.0},
    {'t': 'orders-metrics-m_by_user', 'k': user_id, 'v': 1.0},
    {'t': 'orders-metrics-m_by_prod', 'k': product, 'v': revenue_cents / 100.0},
    {'t': 'orders-metrics-m_prod_cnt', 'k': product, 'v': 1.0},
    {'t': 'orders-metrics-m_thru', 'k': strftime(event_ts AT TIME ZONE 'UTC', '%H:%M'), 'v': 1.0},
    {'t': 'orders-metrics-m_global', 'k': 'total_orders', 'v': 1.0},
    {'t': 'orders-metrics-m_global', 'k': 'total_revenue', 'v': revenue_cents / 100.0}]) AS u
  FROM priced
),
added AS (SELECT u.t || '-changelog' AS topic, kafka_partition, u.k AS state_key, SUM(u.v) AS value FROM updates GROUP BY ALL),
reached AS (
  SELECT a.topic, a.kafka_partition, a.state_key, a.value + COALESCE(e.value, 0) AS value
  FROM added a LEFT JOIN entries e
    ON a.topic = e.service || '-' || e.state_table || '-changelog' AND a.kafka_partition = e.kafka_partition AND a.state_key = e.state_key
)
SELECT * FROM reached
UNION ALL
SELECT topic, kafka_partition, 'avg_order_value',
       CASE WHEN SUM(value) FILTER (state_key = 'total_orders') > 0
            THEN SUM(value) FILTER (state_key = 'total_revenue') / SUM(value) FILTER (state_key = 'total_orders') ELSE 0 END
FROM reached WHERE topic = 'orders-metrics-m_global-changelog' GROUP BY ALL
