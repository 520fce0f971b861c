-- Members of executions once tests made twice for one case gave their runs to the first one made.
WITH t AS (SELECT key, seq, issue_id, upper(regexp_replace(source_ref, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ref
           FROM target_issues WHERE issue_type = 'Test'),
kept AS (SELECT key, first_value(key) OVER (PARTITION BY ref ORDER BY seq, issue_id) AS kept_key FROM t
         WHERE regexp_full_match(ref, 'C[0-9]+')),
r AS (SELECT execution_key, coalesce(kept_key, test_key) AS test_key, run_id, status, started_on
      FROM target_runs LEFT JOIN (SELECT DISTINCT * FROM kept) k ON k.key = test_key)
SELECT execution_key, test_key, run_id, status, count(*) OVER member AS merged FROM r
WINDOW member AS (PARTITION BY execution_key, test_key)
QUALIFY row_number() OVER (PARTITION BY execution_key, test_key ORDER BY started_on DESC NULLS LAST, run_id DESC) = 1
