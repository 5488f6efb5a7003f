-- Preview of the catalog table by id: the first and the last fifty rows, with the total row count.
WITH head AS (SELECT * FROM catalog_tables ORDER BY id ASC LIMIT 50),
tail AS (SELECT * FROM catalog_tables ORDER BY id DESC LIMIT 50),
parts AS (
  SELECT 'first' AS part, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS pos, * FROM head
  UNION ALL
  SELECT 'last' AS part, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS pos, * FROM tail
)
SELECT part, pos, (SELECT count(*) FROM catalog_tables) AS total_records,
  id, short_name, project_id, dataset_id, table_id, description, tags_csv, created_at
FROM parts
