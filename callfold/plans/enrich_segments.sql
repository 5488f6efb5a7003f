-- Kept legs with the queue attributes of every dimension row whose trimmed name matches; distinct rows.
WITH legs AS (
  SELECT DISTINCT conversation_id, conversation_date AS call_date, queue_name AS skill_name, factory_name,
    COALESCE(talk_time_second, 0) + COALESCE(held_time_second, 0) AS aht, message_type,
    agent_bp_number AS bp_executive_num
  FROM segments
  WHERE conversation_date >= DATE '2024-01-01' AND conversation_date < CURRENT_DATE
    AND factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')
    AND originating_direction_type = 'inbound' AND talk_time_second IS NOT NULL
    AND NOT regexp_matches(upper(queue_name), 'CARGO')
)
SELECT DISTINCT l.*, d.Canal_de_Atencion, d.Departamento_SAG, d.Division, d.Fabrica AS Fabrica_dic, d.ID_Cola,
  d.Cola_con_Demanda, d.Jefatura, d.SubGerente, d.Gerencia, d.Script, d.ID_Script
FROM legs l
LEFT JOIN skill_dim d
  ON regexp_replace(d.Nombre_de_Cola, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
   = regexp_replace(l.skill_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
