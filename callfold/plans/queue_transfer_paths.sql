-- Per conversation: its queues in order of time without immediate repeats, and how common its first and last queue are as a pair.
WITH visits AS (
  SELECT DISTINCT conversation_id, leg_start_datetime AS moment, regexp_replace(queue_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS queue
  FROM timed_legs
  WHERE originating_direction_type = 'inbound' AND conversation_id IS NOT NULL AND leg_start_datetime IS NOT NULL AND queue_name IS NOT NULL
),
moves AS (SELECT *, lag(queue) OVER (PARTITION BY conversation_id ORDER BY moment, queue) AS before FROM visits),
paths AS (
  SELECT conversation_id, list(queue ORDER BY moment, queue) AS queue_path
  FROM moves WHERE before IS DISTINCT FROM queue GROUP BY conversation_id
),
pairs AS (
  SELECT queue_path[1] AS a, queue_path[-1] AS b, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS place
  FROM paths WHERE len(queue_path) > 1 GROUP BY ALL
)
SELECT conversation_id, queue_path, (len(queue_path) - 1)::INT AS transfers, queue_path[1] AS first_queue, queue_path[-1] AS last_queue,
  n AS pair_conversations, place AS pair_rank
FROM paths LEFT JOIN pairs ON len(queue_path) > 1 AND a = queue_path[1] AND b = queue_path[-1]
