-- Daily bot rollups whose chosen flags say bot-only, on every channel; messaging as bot_wsp.
WITH daily AS (
  SELECT conversation_id, CAST(conversation_start_datetime AS DATE) AS call_date,
    min(market_code) AS market_code, min(channel_type) AS channel_type, min(is_voicebot) AS is_voicebot,
    min(is_has_queue) AS is_has_queue, min(category_voicebot_typification) AS category_voicebot_typification
  FROM bot_sessions
  WHERE conversation_start_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND conversation_start_datetime < CAST(CURRENT_DATE AS TIMESTAMP)
    AND originating_direction_type = 'inbound'
  GROUP BY conversation_id, CAST(conversation_start_datetime AS DATE)
)
SELECT conversation_id, call_date, market_code,
  CASE WHEN channel_type = 'message' THEN 'bot_wsp' ELSE channel_type END AS channel_type,
  category_voicebot_typification AS cat_bot
FROM daily
WHERE is_voicebot = 1 AND is_has_queue = 0
