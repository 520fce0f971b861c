-- Results of existing runs with status passed, blocked, retest or failed.
SELECT seq, test_id, run_id, title, status_id FROM run_tests
WHERE status_id IN (1, 2, 4, 5) AND run_id IN (SELECT id FROM runs)
