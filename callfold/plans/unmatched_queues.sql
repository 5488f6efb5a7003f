-- Queue names of kept legs with no queue-dimension row after trimming, with leg and conversation counts.
WITH legs AS (
  SELECT DISTINCT conversation_id, conversation_date AS call_date, queue_name AS skill_name, factory_name,
    COALESCE(talk_time_second, 0) + COALESCE(held_time_second, 0) AS aht, message_type,
    agent_bp_number AS bp_executive_num
  FROM segments
  WHERE conversation_date >= DATE '2024-01-01' AND conversation_date < CURRENT_DATE
    AND factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')
    AND originating_direction_type = 'inbound' AND talk_time_second IS NOT NULL
    AND NOT regexp_matches(upper(queue_name), 'CARGO')
),
keys AS (
  SELECT DISTINCT regexp_replace(Nombre_de_Cola, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS k
  FROM skill_dim WHERE Nombre_de_Cola IS NOT NULL
)
SELECT skill_name, count(*) AS legs, count(DISTINCT conversation_id) AS conversations
FROM legs
WHERE NOT EXISTS (
  SELECT 1 FROM keys
  WHERE keys.k = regexp_replace(legs.skill_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
)
GROUP BY skill_name
