-- Rows per calendar month of each dated source; undated rows counted under a NULL month.
SELECT 'segments' AS table_name, CAST(year(conversation_date) AS INTEGER) AS year,
  CAST(month(conversation_date) AS INTEGER) AS month, count(*) AS n
FROM segments GROUP BY 1, 2, 3
UNION ALL
SELECT 'bot_sessions', CAST(year(conversation_start_datetime) AS INTEGER), CAST(month(conversation_start_datetime) AS INTEGER), count(*)
FROM bot_sessions GROUP BY 1, 2, 3
UNION ALL
SELECT 'claims', CAST(year(created_dt) AS INTEGER), CAST(month(created_dt) AS INTEGER), count(*)
FROM claims GROUP BY 1, 2, 3
UNION ALL
SELECT 'post_call', CAST(year(load_datetime) AS INTEGER), CAST(month(load_datetime) AS INTEGER), count(*)
FROM post_call GROUP BY 1, 2, 3
UNION ALL
SELECT 'volume_facts', CAST(year(call_date) AS INTEGER), CAST(month(call_date) AS INTEGER), count(*)
FROM volume_facts GROUP BY 1, 2, 3
