-- Issue id and summary of every distinct run test key that has an issue.
SELECT DISTINCT r.test_key AS key, i.issue_id, i.summary FROM target_runs r JOIN target_issues i ON i.key = r.test_key
