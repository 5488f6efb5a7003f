-- Distinct tags across saved queries, ranked in code-point order from 1.
WITH tags AS (
  SELECT DISTINCT unnest(list_filter(
    list_transform(string_split(tags_csv, ','),
                   lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')),
    lambda t: t <> '')) AS tag
  FROM saved_queries
)
SELECT CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS pos, tag FROM tags
