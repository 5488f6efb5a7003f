-- Two-ended preview of the stored queue-volume result, ordered by queue and vendor.
WITH result AS (
  SELECT queue_name, factory_name, count(*) AS legs, CAST(sum(talk_time_second) AS BIGINT) AS talk_seconds,
    to_json(COALESCE(list_sort(list(DISTINCT message_type) FILTER (WHERE message_type IS NOT NULL)), []::VARCHAR[]))
      AS message_types
  FROM segments
  GROUP BY queue_name, factory_name
),
head AS (SELECT * FROM result ORDER BY queue_name ASC NULLS FIRST, factory_name ASC NULLS FIRST LIMIT 50),
tail AS (SELECT * FROM result ORDER BY queue_name DESC NULLS LAST, factory_name DESC NULLS LAST LIMIT 50),
parts AS (
  SELECT 'first' AS part,
    CAST(row_number() OVER (ORDER BY queue_name ASC NULLS FIRST, factory_name ASC NULLS FIRST) AS INTEGER) AS pos, *
  FROM head
  UNION ALL
  SELECT 'last' AS part,
    CAST(row_number() OVER (ORDER BY queue_name ASC NULLS FIRST, factory_name ASC NULLS FIRST) AS INTEGER) AS pos, *
  FROM tail
)
SELECT part, pos, (SELECT count(*) FROM result) AS total_records, queue_name, factory_name, legs, talk_seconds,
  message_types
FROM parts
