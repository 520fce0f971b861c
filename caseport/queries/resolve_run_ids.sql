-- First run (smallest numeric id) and run count of every (execution, test).
SELECT execution_key, test_key, arg_min(run_id, (TRY_CAST(run_id AS DECIMAL(38,0)), run_id)) AS run_id,
  count(*)::BIGINT AS runs
FROM target_runs GROUP BY ALL
