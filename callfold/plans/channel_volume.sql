-- Per channel in 2025: records and weighted volume (a NULL weight counts as one); first ten channels by name.
SELECT
  canal,
  count(*) AS total_registros,
  CAST(sum(COALESCE(factor, 1)) AS BIGINT) AS volumen_total
FROM volume_facts
WHERE call_date >= DATE '2025-01-01' AND call_date < DATE '2026-01-01'
GROUP BY canal
ORDER BY canal ASC NULLS FIRST
LIMIT 10
