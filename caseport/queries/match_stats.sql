-- Distinct Test keys, report rows matching one, and Test keys no report row has.
WITH k AS (SELECT DISTINCT upper(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k FROM target_issues WHERE issue_type = 'Test'),
r AS (SELECT upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k FROM migration_report)
SELECT (SELECT count(*) FROM k)::BIGINT AS export_keys,
  (SELECT count(*) FROM r WHERE k IN (SELECT k FROM k))::BIGINT AS matched_rows,
  (SELECT count(*) FROM k WHERE k NOT IN (SELECT k FROM r WHERE k IS NOT NULL))::BIGINT AS unmatched_keys
