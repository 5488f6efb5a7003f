-- Kept agent legs: inbound, in the window, allowed vendors, with talk time, no cargo queue; distinct projection.
SELECT DISTINCT
  conversation_id,
  conversation_date AS call_date,
  queue_name AS skill_name,
  factory_name,
  COALESCE(talk_time_second, 0) + COALESCE(held_time_second, 0) AS aht,
  message_type,
  agent_bp_number AS bp_executive_num
FROM segments
WHERE conversation_date >= DATE '2024-01-01'
  AND conversation_date < CURRENT_DATE
  AND factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')
  AND originating_direction_type = 'inbound'
  AND talk_time_second IS NOT NULL
  AND NOT regexp_matches(upper(queue_name), 'CARGO')
