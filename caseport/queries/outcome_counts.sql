-- Report rows per repair verdict bucket, listed buckets included with 0.
WITH counts AS (SELECT coalesce(replace(lower(regexp_replace(action, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), ' ', '_'), 'none') AS bucket, count(*) AS n FROM migration_report GROUP BY 1),
listed AS (SELECT * FROM (VALUES ('steps_readded'), ('partial_after_add'), ('add_failed'), ('remove_failed'),
  ('no_source_steps'), ('not_found'), ('failed'), ('planned')) t(bucket))
SELECT coalesce(l.bucket, c.bucket) AS bucket, coalesce(c.n, 0)::BIGINT AS "rows"
FROM listed l FULL OUTER JOIN counts c ON l.bucket = c.bucket
