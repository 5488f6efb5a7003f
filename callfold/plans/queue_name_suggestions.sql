-- Per queue missing from the dimension: the dimension's name that shares most three-character runs with it, in any case.
WITH legs AS (
  SELECT DISTINCT conversation_id, conversation_date, regexp_replace(queue_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name,
    queue_name AS skill_name, factory_name, COALESCE(talk_time_second, 0) + COALESCE(held_time_second, 0) AS aht, message_type, agent_bp_number
  FROM segments
  WHERE conversation_date >= DATE '2024-01-01' AND conversation_date < CURRENT_DATE
    AND factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')
    AND originating_direction_type = 'inbound' AND talk_time_second IS NOT NULL
    AND NOT regexp_matches(upper(queue_name), 'CARGO')
),
known AS (
  SELECT DISTINCT regexp_replace(Nombre_de_Cola, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS queue
  FROM skill_dim WHERE Nombre_de_Cola IS NOT NULL
),
missing AS (SELECT skill_name, name, count(*) AS legs FROM legs WHERE name NOT IN (SELECT queue FROM known) GROUP BY ALL),
a AS (SELECT *, list_distinct([upper(name)[i : i + 2] FOR i IN range(1, greatest(len(name) - 1, 2))]) AS runs FROM missing),
b AS (SELECT *, list_distinct([upper(queue)[i : i + 2] FOR i IN range(1, greatest(len(queue) - 1, 2))]) AS runs FROM known),
scored AS (
  SELECT skill_name, queue, len(list_intersect(a.runs, b.runs)) AS shared, len(a.runs) + len(b.runs) - shared AS either
  FROM a CROSS JOIN b
),
ranked AS (
  SELECT skill_name, queue, shared / either AS similarity, row_number() OVER (PARTITION BY skill_name ORDER BY shared / either DESC, queue) AS place
  FROM scored WHERE shared > 0
)
SELECT skill_name, legs, queue AS suggested_queue, similarity
FROM missing LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (skill_name)
