-- Catalog entries' raw comma-separated tag text as tag lists (trimmed, empty pieces dropped, order kept).
SELECT id, list_filter(
    list_transform(string_split(tags_csv, ','),
                   lambda t: regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')),
    lambda t: t <> '') AS tags
FROM catalog_tables
