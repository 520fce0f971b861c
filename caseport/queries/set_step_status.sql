-- The second step of every run set to PASSED, when it exists.
SELECT run_id, CASE WHEN len(steps) > 1 THEN steps[2].id END AS step_id, 'PASSED' AS status,
  coalesce(len(steps) > 1, false) AS accepted
FROM target_runs
