-- Each reported key: unknown, issue only, or indexed test.
WITH k AS (SELECT DISTINCT upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS key FROM migration_report
           WHERE upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IS NOT NULL AND upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) <> ''),
i AS (SELECT upper(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS key, arg_min(issue_id, seq) AS issue_id, arg_min(issue_type, seq) AS issue_type,
        arg_min(summary, seq) AS summary FROM target_issues GROUP BY 1)
SELECT k.key, CASE WHEN i.issue_id IS NULL THEN 'unknown'
  WHEN i.issue_id NOT IN (SELECT issue_id FROM target_tests) THEN 'issue_only' ELSE 'indexed' END AS state,
  i.issue_type, left(i.summary, 60) AS summary_60
FROM k LEFT JOIN i ON i.key = k.key
