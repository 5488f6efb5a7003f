-- Per conversation: agents' categories ordered by agent id as text (NULL first), and the first agent's three.
WITH kept AS (
  SELECT conversation_id, string_split(conversation_id_original, '_')[2] AS agent_id,
    first_category, second_category, third_category
  FROM post_call
  WHERE load_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND load_datetime < CAST(CURRENT_DATE AS TIMESTAMP)
),
rolled AS (
  SELECT conversation_id,
    list(struct_pack(agent_id := agent_id, first_category := first_category,
                     second_category := second_category, third_category := third_category)
         ORDER BY agent_id ASC NULLS FIRST, first_category ASC NULLS FIRST,
                  second_category ASC NULLS FIRST, third_category ASC NULLS FIRST) AS all_agents
  FROM kept
  GROUP BY conversation_id
)
SELECT conversation_id, all_agents, all_agents[1].first_category AS first_category,
  all_agents[1].second_category AS second_category, all_agents[1].third_category AS third_category
FROM rolled
