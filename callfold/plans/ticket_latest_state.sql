-- Current state of every ticket: first and last record, record count, latest non-NULL value of each attribute.
SELECT
  ticket_id,
  min(created_dt) AS first_created,
  max(created_dt) AS last_created,
  count(*) AS records,
  COALESCE(arg_max(agent_group_name, row(created_dt, agent_group_name))
             FILTER (WHERE agent_group_name IS NOT NULL AND created_dt IS NOT NULL),
           max(agent_group_name) FILTER (WHERE created_dt IS NULL)) AS agent_group_name,
  COALESCE(arg_max(factory_name, row(created_dt, factory_name))
             FILTER (WHERE factory_name IS NOT NULL AND created_dt IS NOT NULL),
           max(factory_name) FILTER (WHERE created_dt IS NULL)) AS factory_name,
  COALESCE(arg_max(language_name, row(created_dt, language_name))
             FILTER (WHERE language_name IS NOT NULL AND created_dt IS NOT NULL),
           max(language_name) FILTER (WHERE created_dt IS NULL)) AS language_name,
  COALESCE(arg_max(contact_form_name, row(created_dt, contact_form_name))
             FILTER (WHERE contact_form_name IS NOT NULL AND created_dt IS NOT NULL),
           max(contact_form_name) FILTER (WHERE created_dt IS NULL)) AS contact_form_name,
  COALESCE(arg_max(claim_ai_typification, row(created_dt, claim_ai_typification))
             FILTER (WHERE claim_ai_typification IS NOT NULL AND created_dt IS NOT NULL),
           max(claim_ai_typification) FILTER (WHERE created_dt IS NULL)) AS claim_ai_typification,
  COALESCE(arg_max(claim_ai_subtypification, row(created_dt, claim_ai_subtypification))
             FILTER (WHERE claim_ai_subtypification IS NOT NULL AND created_dt IS NOT NULL),
           max(claim_ai_subtypification) FILTER (WHERE created_dt IS NULL)) AS claim_ai_subtypification
FROM claims
GROUP BY ticket_id
