-- One row per member of an execution, with the execution's summary.
SELECT r.execution_key, coalesce(i.summary, 'Test ' || r.execution_key) AS summary, r.test_key, r.status
FROM target_runs r LEFT JOIN target_issues i ON i.key = r.execution_key
