-- Distinct case ids (prefix stripped) that no report id equals.
SELECT DISTINCT regexp_replace('C' || id::VARCHAR, '^C', '') AS missing_id FROM cases
WHERE regexp_replace('C' || id::VARCHAR, '^C', '') NOT IN
  (SELECT source_id FROM migration_report WHERE source_id IS NOT NULL)
