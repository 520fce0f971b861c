-- Case rows whose stripped id equals no stripped report id.
SELECT seq, regexp_replace('C' || id::VARCHAR, '^C', '') AS case_id FROM cases c
WHERE NOT EXISTS (SELECT 1 FROM migration_report r
                  WHERE regexp_replace(r.source_id, '^C', '') = regexp_replace('C' || c.id::VARCHAR, '^C', ''))
