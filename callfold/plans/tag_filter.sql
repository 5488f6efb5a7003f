-- Catalog entries carrying the tag 'reporting' or 'kpi' (exact, case-sensitive).
WITH tagged AS (
  SELECT id, short_name, list_filter(
    list_transform(string_split(tags_csv, ','),
                   lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')),
    lambda t: t <> '') AS tags
  FROM catalog_tables
)
SELECT id, short_name, tags FROM tagged WHERE list_has_any(tags, ['reporting', 'kpi'])
