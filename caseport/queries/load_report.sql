-- The report as read, with the missing-key flag.
SELECT seq, source_id, target_key, folder, title, export_status, steps_status, failure_reason, action,
  source_id IS NULL OR lower(regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan', 'none') AS key_missing
FROM migration_report
