-- Ticket records of 2024-2026 passing the tag, agent, subject, group, solve-time and form rules.
SELECT ticket_id, created_dt, agent_group_name, factory_name,
  CASE WHEN language_name LIKE 'PT%' THEN 'BR' ELSE 'SSC' END AS language_name,
  contact_form_name, agent_name, subject_desc, tag_list, solved_dt, claim_ai_typification, claim_ai_subtypification
FROM claims
WHERE year(created_dt) IN (2024, 2025, 2026)
  AND NOT regexp_matches(tag_list, 'monoquebrado|multiquebrado')
  AND tag_list NOT LIKE '%project_child%'
  AND upper(agent_name) <> 'SKYWARD AIRLINES'
  AND NOT regexp_matches(upper(subject_desc), 'TEST GOPE')
  AND NOT regexp_matches(agent_group_name, '(?i)SOPORTE|SUPORTE')
  AND date_diff('second', date_trunc('second', created_dt), date_trunc('second', solved_dt)) > 10
  AND (
    (agent_group_name <> 'HVC KON BR'
     AND upper(contact_form_name) NOT IN ('AGWS', 'WEB DEVOLUCIONES', 'URA', 'SPECIAL SERVICES'))
    OR (agent_group_name = 'HVC KON BR' AND upper(contact_form_name) = 'SPECIAL SERVICES')
  )
