-- Every (result, Test issue) pair whose title equals the summary.
SELECT t.seq, t.test_id, t.title, i.key AS issue_key FROM run_tests t
JOIN target_issues i ON i.summary = t.title AND i.issue_type = 'Test'
