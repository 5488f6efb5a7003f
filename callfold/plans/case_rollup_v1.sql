-- One contact row per eligible 2024-2026 ticket: first date, groups, vendors, latest market, type and subtype.
WITH eligible AS (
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
)
SELECT
  ticket_id AS conversation_id,
  CAST(min(created_dt) AS DATE) AS call_date,
  list_sort(list(DISTINCT agent_group_name) FILTER (WHERE agent_group_name IS NOT NULL)) AS skill_name,
  list_sort(list(DISTINCT COALESCE(factory_name, 'NO_FACTORY'))) AS factory_name,
  arg_max(language_name, row(created_dt, language_name)) FILTER (WHERE language_name IS NOT NULL) AS market_code,
  'CASES' AS channel_type,
  arg_max(claim_ai_typification, row(created_dt, claim_ai_typification))
    FILTER (WHERE claim_ai_typification IS NOT NULL) AS cat_bot,
  'HUMAN' AS is_human,
  arg_max(claim_ai_subtypification, row(created_dt, claim_ai_subtypification))
    FILTER (WHERE claim_ai_subtypification IS NOT NULL) AS cat_pca
FROM eligible
GROUP BY ticket_id
