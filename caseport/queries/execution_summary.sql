-- Per execution: tests, runs with a status, steps and failed steps.
SELECT execution_key, count(DISTINCT test_key)::BIGINT AS tests,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'TODO')::BIGINT AS with_status,
  sum(coalesce(len(steps), 0))::BIGINT AS steps,
  sum(coalesce(len(list_filter(steps, lambda s: s.status = 'FAILED')), 0))::BIGINT AS failed_steps
FROM target_runs GROUP BY ALL
