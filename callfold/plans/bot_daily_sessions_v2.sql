-- Inbound bot rows in the window, one per conversation and day; each attribute its least non-NULL value.
SELECT
  conversation_id,
  CAST(conversation_start_datetime AS DATE) AS call_date,
  min(market_code) AS market_code,
  min(channel_type) AS channel_type,
  min(is_voicebot) AS is_voicebot,
  min(is_has_queue) AS is_has_queue,
  min(intent_type) AS intent_type,
  min(category_voicebot_typification) AS category_voicebot_typification,
  min(voicebot_category_process) AS voicebot_category_process
FROM bot_sessions
WHERE conversation_start_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND conversation_start_datetime < CAST(CURRENT_DATE AS TIMESTAMP)
  AND originating_direction_type = 'inbound'
GROUP BY conversation_id, CAST(conversation_start_datetime AS DATE)
