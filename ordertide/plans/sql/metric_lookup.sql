WITH {restored_state},
requests(state_table, state_key) AS (VALUES
  ('dlq_stats', 'total'), ('dlq_stats', 'success'), ('dlq_stats', 'retry_sent'), ('dlq_stats', 'dlq'),
  ('m_by_user', 'user_500'), ('m_by_user', 'user_0'), ('total_revenue', 'all'))
SELECT q.state_table, q.state_key, CAST(COALESCE(SUM(r.value), 0) AS DOUBLE) AS value
FROM requests q LEFT JOIN restored r USING (state_table, state_key)
GROUP BY q.state_table, q.state_key
