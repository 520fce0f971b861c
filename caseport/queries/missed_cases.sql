-- Distinct report ids equal to no target back-reference.
SELECT DISTINCT source_id FROM migration_report
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_ref FROM target_issues WHERE source_ref IS NOT NULL)
