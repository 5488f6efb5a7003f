-- Row count of each contact-centre source.
SELECT 'segments' AS table_name, count(*) AS total_rows FROM segments
UNION ALL SELECT 'bot_sessions', count(*) FROM bot_sessions
UNION ALL SELECT 'claims', count(*) FROM claims
UNION ALL SELECT 'post_call', count(*) FROM post_call
UNION ALL SELECT 'skill_dim', count(*) FROM skill_dim
UNION ALL SELECT 'skill_country', count(*) FROM skill_country
UNION ALL SELECT 'volume_facts', count(*) FROM volume_facts
