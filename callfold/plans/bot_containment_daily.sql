-- Per day: inbound bot rows in the window, the bot-only ones, and their distinct conversation ids.
SELECT
  CAST(conversation_start_datetime AS DATE) AS call_date,
  count(*) AS sessions,
  count(*) FILTER (WHERE is_voicebot = 1 AND is_has_queue = 0) AS contained,
  count(DISTINCT conversation_id) FILTER (WHERE is_voicebot = 1 AND is_has_queue = 0) AS contained_conversations
FROM bot_sessions
WHERE conversation_start_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND conversation_start_datetime < CAST(CURRENT_DATE AS TIMESTAMP)
  AND originating_direction_type = 'inbound'
GROUP BY CAST(conversation_start_datetime AS DATE)
