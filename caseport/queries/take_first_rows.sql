-- The first 100 report rows in landing order.
SELECT seq, source_id, export_status FROM migration_report ORDER BY seq LIMIT 100
