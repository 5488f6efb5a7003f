-- Per agent, call month and post-call first category: conversations and post-call rows matched to the agent's kept legs.
WITH kept_legs AS (
  SELECT conversation_id, agent_bp_number, conversation_date
  FROM segments
  WHERE conversation_date >= DATE '2024-01-01'
    AND conversation_date < CURRENT_DATE
    AND factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')
    AND originating_direction_type = 'inbound'
    AND talk_time_second IS NOT NULL
    AND NOT regexp_matches(upper(queue_name), 'CARGO')
),
pairs AS (
  SELECT conversation_id, agent_bp_number, MIN(conversation_date) AS first_call_date
  FROM kept_legs
  WHERE conversation_id IS NOT NULL AND agent_bp_number IS NOT NULL
  GROUP BY conversation_id, agent_bp_number
),
calls AS (
  SELECT conversation_id, string_split(conversation_id_original, '_')[2] AS agent_id, first_category
  FROM post_call
  WHERE load_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND load_datetime < CAST(CURRENT_DATE AS TIMESTAMP)
)
SELECT p.agent_bp_number,
  CAST(date_trunc('month', p.first_call_date) AS DATE) AS call_month,
  c.first_category,
  COUNT(DISTINCT c.conversation_id) AS conversations,
  COUNT(*) AS category_rows
FROM calls c
JOIN pairs p ON c.conversation_id = p.conversation_id AND c.agent_id = CAST(p.agent_bp_number AS VARCHAR)
GROUP BY p.agent_bp_number, call_month, c.first_category
