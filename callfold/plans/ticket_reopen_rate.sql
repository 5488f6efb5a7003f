-- Per support group and month of the first record: tickets, those solved, and those with a record created after the first solve.
WITH kept AS (
  SELECT * FROM claims
  WHERE created_dt >= TIMESTAMP '2024-01-01 00:00:00' AND created_dt < CAST(CURRENT_DATE AS TIMESTAMP)
    AND ticket_id IS NOT NULL
),
per_ticket AS (
  SELECT ticket_id,
    MIN(created_dt) AS first_created,
    MAX(created_dt) AS last_created,
    MIN(CASE WHEN solved_dt >= created_dt THEN solved_dt END) AS first_solved
  FROM kept
  GROUP BY ticket_id
),
first_group AS (
  SELECT k.ticket_id, MIN(k.agent_group_name) AS agent_group_name
  FROM kept k JOIN per_ticket t ON k.ticket_id = t.ticket_id AND k.created_dt = t.first_created
  GROUP BY k.ticket_id
)
SELECT g.agent_group_name,
  CAST(date_trunc('month', t.first_created) AS DATE) AS created_month,
  COUNT(*) AS tickets,
  COUNT(*) FILTER (WHERE t.first_solved IS NOT NULL) AS solved_tickets,
  COUNT(*) FILTER (WHERE t.first_solved IS NOT NULL AND t.last_created > t.first_solved) AS reopened_tickets
FROM per_ticket t JOIN first_group g ON t.ticket_id = g.ticket_id
GROUP BY g.agent_group_name, created_month
