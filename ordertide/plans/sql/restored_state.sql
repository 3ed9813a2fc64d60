-- Service state tables rebuilt from state_changelog: latest record per topic,
-- partition and key; numeric values summed over shards; m_global's average
-- recomputed from its totals.
cl AS (SELECT DISTINCT * FROM state_changelog WHERE topic LIKE '%-changelog'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, state_key ORDER BY kafka_offset DESC) AS rn
    FROM cl) WHERE rn = 1
),
entries AS (
  SELECT regexp_extract(topic, '^(.*)-([^-]+)-changelog$', 1) AS service,
         regexp_extract(topic, '^(.*)-([^-]+)-changelog$', 2) AS state_table, kafka_partition,
         CASE WHEN json_valid(state_key) THEN json_extract_string(state_key, '$') ELSE state_key END AS state_key,
         CASE WHEN json_valid(state_value) AND json_type(state_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(state_value AS DOUBLE) END AS value
  FROM latest
),
summed AS (
  SELECT service, state_table, state_key, SUM(value) AS value
  FROM entries WHERE value IS NOT NULL AND service <> '' GROUP BY ALL
),
global_totals AS (
  SELECT service, SUM(CASE WHEN state_key = 'total_revenue' THEN value END) AS rev,
         SUM(CASE WHEN state_key = 'total_orders' THEN value END) AS cnt
  FROM summed WHERE state_table = 'm_global' GROUP BY service
),
restored AS (
  SELECT s.service, s.state_table, s.state_key,
         CASE WHEN s.state_table = 'm_global' AND s.state_key = 'avg_order_value'
              THEN CASE WHEN g.cnt > 0 THEN COALESCE(g.rev, 0) / g.cnt ELSE 0.0 END
              ELSE s.value END AS value
  FROM summed s LEFT JOIN global_totals g USING (service)
)
