-- Raw inbound bot-only sessions in the window on the voice and messaging channels; messaging as bot_wsp.
SELECT
  conversation_id,
  CAST(conversation_start_datetime AS DATE) AS call_date,
  market_code,
  CASE WHEN channel_type = 'message' THEN 'bot_wsp' ELSE channel_type END AS channel_type,
  category_voicebot_typification AS cat_bot,
  intent_type,
  voicebot_category_process,
  entity_id,
  customer_id
FROM bot_sessions
WHERE conversation_start_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND conversation_start_datetime < CAST(CURRENT_DATE AS TIMESTAMP)
  AND originating_direction_type = 'inbound'
  AND is_voicebot = 1
  AND is_has_queue = 0
  AND channel_type IN ('voice', 'message')
