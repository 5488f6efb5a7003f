-- The bot-session table in landing types: flag as boolean, queue flag as double, the rest unchanged.
SELECT conversation_id, conversation_start_datetime, market_code, channel_type,
  CAST(is_voicebot AS BOOLEAN) AS is_voicebot, CAST(is_has_queue AS DOUBLE) AS is_has_queue,
  originating_direction_type, intent_type, category_voicebot_typification, voicebot_category_process,
  entity_id, customer_id
FROM bot_sessions
