-- Per session handed to a human queue: the conversation's first inbound leg from then on, its queue and the wait.
WITH sessions AS (
  SELECT DISTINCT conversation_id, conversation_start_datetime AS session_start FROM bot_sessions
  WHERE originating_direction_type = 'inbound' AND is_has_queue = 1 AND conversation_id IS NOT NULL
    AND conversation_start_datetime >= DATE '2025-07-01' AND conversation_start_datetime < CURRENT_DATE
),
legs AS (
  SELECT conversation_id, leg_start_datetime AS moment, regexp_replace(queue_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS queue
  FROM timed_legs WHERE originating_direction_type = 'inbound'
),
ranked AS (
  SELECT s.conversation_id, session_start, moment, queue,
    row_number() OVER (PARTITION BY s.conversation_id, session_start ORDER BY moment, queue NULLS LAST) AS place
  FROM sessions s LEFT JOIN legs l ON l.conversation_id = s.conversation_id AND l.moment >= session_start
)
SELECT conversation_id, session_start, moment AS leg_start, queue AS queue_name, (epoch_us(moment) - epoch_us(session_start)) / 1000000 AS wait_seconds
FROM ranked WHERE place = 1
