-- Status of every source result's test (position 0) and of its steps, for new executions.
WITH t AS (SELECT upper(regexp_replace(source_ref, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ref, key, issue_id FROM target_issues WHERE issue_type = 'Test'
           QUALIFY row_number() OVER (PARTITION BY ref ORDER BY seq, issue_id) = 1),
s AS (SELECT issue_id, max(coalesce(len(steps), 0)) AS steps FROM target_tests GROUP BY issue_id),
m AS (SELECT r.plan_id, r.id AS run_id, t.key AS test_key, rt.status_id, coalesce(s.steps, 0) AS steps
      FROM run_tests rt JOIN runs r ON r.id = rt.run_id JOIN t ON t.ref = 'C' || rt.case_id LEFT JOIN s ON s.issue_id = t.issue_id
      QUALIFY row_number() OVER (PARTITION BY r.id, t.key ORDER BY rt.seq DESC, rt.test_id DESC) = 1),
c AS (SELECT DISTINCT code, split_part(value, '|', 2) AS name FROM mappings WHERE map_name = 'run_status')
SELECT m.plan_id, m.run_id, m.test_key, unnest(range(0, m.steps + 1)) AS position, c.name AS status
FROM m LEFT JOIN c ON c.code = m.status_id::VARCHAR
