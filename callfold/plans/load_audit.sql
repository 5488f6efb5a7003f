-- Bot-session load check: all rows, and rows that started in February 2026.
SELECT
  count(*) AS total_rows,
  count(*) FILTER (WHERE conversation_start_datetime >= TIMESTAMP '2026-02-01 00:00:00'
                     AND conversation_start_datetime < TIMESTAMP '2026-03-01 00:00:00') AS month_rows
FROM bot_sessions
