-- Bot-handled sessions since leg times began, and whether an inbound leg started within the next 24 hours.
WITH sessions AS (
  SELECT DISTINCT conversation_id, conversation_start_datetime AS session_start FROM bot_sessions
  WHERE originating_direction_type = 'inbound' AND is_voicebot = 1 AND is_has_queue = 0 AND channel_type IN ('voice', 'message')
    AND conversation_start_datetime >= DATE '2025-07-01' AND conversation_start_datetime < CURRENT_DATE
)
SELECT conversation_id, session_start,
  CASE WHEN EXISTS (
    SELECT 1 FROM timed_legs l
    WHERE l.conversation_id = s.conversation_id AND l.originating_direction_type = 'inbound'
      AND l.leg_start_datetime BETWEEN session_start AND session_start + INTERVAL 24 HOUR
  ) THEN 'BOTH' ELSE 'NOT_HUMAN' END AS is_human
FROM sessions s
