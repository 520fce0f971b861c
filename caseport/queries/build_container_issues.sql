-- Execution records of source runs and plan records of their plans.
SELECT 'execution' AS kind, id AS source_id, name AS summary, description, 'Medium' AS priority,
  CASE WHEN plan_id IS NOT NULL THEN 'P' || plan_id::VARCHAR END AS plan_ref FROM runs
UNION ALL
SELECT DISTINCT 'plan', plan_id, 'Plan ' || plan_id::VARCHAR, '', NULL, NULL FROM runs WHERE plan_id IS NOT NULL
