-- Bot conversation ids with two or more distinct market codes, compared exactly.
SELECT
  conversation_id,
  list_sort(list(DISTINCT market_code) FILTER (WHERE market_code IS NOT NULL)) AS markets,
  count(*) AS n_rows
FROM bot_sessions
WHERE conversation_id IS NOT NULL
GROUP BY conversation_id
HAVING count(DISTINCT market_code) >= 2
