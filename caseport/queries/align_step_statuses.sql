-- Steps paired with the wanted statuses PASSED, FAILED by position.
WITH s AS (SELECT run_id, len(steps) AS n, unnest(steps) AS st, generate_subscripts(steps, 1) AS pos
           FROM target_runs WHERE steps IS NOT NULL)
SELECT run_id, pos::INTEGER AS position, st.id AS step_id, (['PASSED', 'FAILED'])[pos] AS status, n <> 2 AS mismatch
FROM s WHERE pos <= 2
