-- Values that refer to a row that never landed, and how many records hold them.
WITH s AS (SELECT * FROM sections QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
held AS (
  SELECT 'sections.parent_id' AS reference, parent_id::VARCHAR AS missing, id::VARCHAR AS record FROM s WHERE parent_id NOT IN (SELECT id FROM sections)
  UNION ALL SELECT 'cases.section_id', section_id::VARCHAR, id::VARCHAR FROM c WHERE section_id NOT IN (SELECT id FROM sections)
  UNION ALL SELECT 'cases.attachment_id', a, id::VARCHAR FROM (
    SELECT id, unnest(regexp_extract_all(concat_ws(' ', description, preconds, array_to_string(flatten(list_transform(steps, lambda s: [s.content, s.expected])), ' ')),
                                         'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1)) AS a FROM c) WHERE a NOT IN (SELECT attachment_id FROM attachments)
  UNION ALL SELECT 'run_tests.run_id', run_id::VARCHAR, test_id::VARCHAR FROM run_tests WHERE run_id NOT IN (SELECT id FROM runs)
  UNION ALL SELECT 'run_tests.case_id', case_id::VARCHAR, test_id::VARCHAR FROM run_tests WHERE case_id NOT IN (SELECT id FROM cases)
  UNION ALL SELECT 'target_tests.issue_id', issue_id, issue_id FROM target_tests WHERE issue_id NOT IN (SELECT issue_id FROM target_issues)
  UNION ALL SELECT 'target_runs.execution_key', execution_key, run_id FROM target_runs WHERE execution_key NOT IN (SELECT key FROM target_issues WHERE key IS NOT NULL)
  UNION ALL SELECT 'target_runs.test_key', test_key, run_id FROM target_runs WHERE test_key NOT IN (SELECT key FROM target_issues WHERE key IS NOT NULL)
  UNION ALL SELECT 'target_issues.source_ref', name, issue_id FROM (
    SELECT issue_id, unnest(regexp_split_to_array(upper(source_ref), '\W+')) AS name FROM target_issues WHERE issue_type = 'Test')
    WHERE regexp_full_match(name, 'C[0-9]+') AND name NOT IN (SELECT 'C' || id FROM cases))
SELECT reference, missing, count(DISTINCT record) AS records FROM held GROUP BY reference, missing
