-- Trimmed queue keys with more than one distinct attribute row in the queue dimension.
WITH keyed AS (
  SELECT regexp_replace(Nombre_de_Cola, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS queue_key,
    Canal_de_Atencion, Departamento_SAG, Division, Fabrica, ID_Cola, Cola_con_Demanda, Jefatura, SubGerente,
    Gerencia, Script, ID_Script
  FROM skill_dim
  WHERE Nombre_de_Cola IS NOT NULL
),
row_counts AS (SELECT queue_key, count(*) AS n_rows FROM keyed GROUP BY queue_key),
variants AS (SELECT queue_key, count(*) AS n_variants FROM (SELECT DISTINCT * FROM keyed) GROUP BY queue_key)
SELECT r.queue_key, r.n_rows, v.n_variants
FROM row_counts r JOIN variants v ON r.queue_key = v.queue_key
WHERE v.n_variants > 1
