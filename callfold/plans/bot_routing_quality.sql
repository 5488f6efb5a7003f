-- Per bot intent and first human queue: conversations, and those that went on to another queue.
WITH visits AS (
  SELECT conversation_id, leg_start_datetime AS moment, regexp_replace(queue_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS queue
  FROM timed_legs
  WHERE originating_direction_type = 'inbound' AND conversation_id IS NOT NULL AND leg_start_datetime IS NOT NULL AND queue_name IS NOT NULL
),
starts AS (
  SELECT conversation_id, first(queue ORDER BY moment, queue) AS first_queue, count(DISTINCT queue) > 1 AS moved
  FROM visits GROUP BY conversation_id
)
SELECT intent_type, first_queue, count(*) AS conversations, count_if(moved) AS transferred
FROM starts JOIN (
  SELECT DISTINCT conversation_id, intent_type FROM bot_sessions
  WHERE originating_direction_type = 'inbound' AND is_has_queue = 1
) USING (conversation_id)
GROUP BY intent_type, first_queue
