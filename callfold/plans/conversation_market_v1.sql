-- One market per bot conversation id from every bot row: the least non-NULL code.
SELECT conversation_id, min(market_code) AS market_code
FROM bot_sessions
GROUP BY conversation_id
