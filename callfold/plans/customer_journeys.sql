-- Per customer and journey (contacts at most seven days apart): its span, contacts, agent contacts, agent time and reasons.
WITH contacts AS (
  SELECT customer_id, conversation_id, min(conversation_start_datetime) AS t
  FROM bot_sessions
  WHERE originating_direction_type = 'inbound' AND customer_id IS NOT NULL AND conversation_id IS NOT NULL
    AND conversation_start_datetime >= DATE '2024-01-01' AND conversation_start_datetime < CURRENT_DATE
  GROUP BY ALL
),
legs AS (
  SELECT DISTINCT conversation_id, conversation_date, queue_name, factory_name,
    COALESCE(talk_time_second, 0) + COALESCE(held_time_second, 0) AS aht, message_type, agent_bp_number
  FROM segments
  WHERE conversation_date >= DATE '2024-01-01' AND conversation_date < CURRENT_DATE
    AND factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')
    AND originating_direction_type = 'inbound' AND talk_time_second IS NOT NULL
    AND NOT regexp_matches(upper(queue_name), 'CARGO')
),
handled AS (SELECT conversation_id, sum(aht) AS seconds FROM legs GROUP BY ALL),
steps AS (
  SELECT *, COALESCE(t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) > INTERVAL 168 HOURS, false) AS begins FROM contacts
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY customer_id ORDER BY t) AS journey FROM steps),
reasons AS (
  SELECT customer_id, journey, list_sort(list(DISTINCT first_category)) AS found
  FROM numbered JOIN post_call USING (conversation_id)
  WHERE first_category IS NOT NULL AND load_datetime >= DATE '2024-01-01' AND load_datetime < CURRENT_DATE
  GROUP BY ALL
)
SELECT customer_id, min(t) AS journey_start, max(t) AS journey_end, count(*) AS contacts, count(h.conversation_id) AS agent_contacts,
  COALESCE(sum(seconds), 0) AS handle_seconds, COALESCE(any_value(found), []) AS reasons
FROM numbered n LEFT JOIN handled h USING (conversation_id) LEFT JOIN reasons USING (customer_id, journey)
GROUP BY customer_id, journey
