-- Cases per requirement: named, with a test, and last passed or failed.
WITH r AS (SELECT case_id, status_id, tested_on, seq, test_id, lag(status_id) OVER w AS before, row_number() OVER w AS place
      FROM (SELECT DISTINCT * FROM run_tests WHERE status_id IN (1, 2, 4, 5) AND case_id IS NOT NULL)
      WINDOW w AS (PARTITION BY case_id ORDER BY tested_on NULLS FIRST, seq, test_id)),
g AS (SELECT case_id, count(*) AS results, max(place) AS last_place, coalesce(max(place) FILTER (WHERE status_id <> 5), 0) AS sound_place,
        count(*) FILTER (WHERE before <> status_id) AS changes FROM r GROUP BY case_id),
n AS (SELECT DISTINCT id, upper(regexp_replace(unnest(string_split(refs, ',')), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS requirement
      FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)),
t AS (SELECT DISTINCT unnest(regexp_split_to_array(upper(source_ref), '\W+')) AS name FROM target_issues WHERE issue_type = 'Test')
SELECT requirement, count(*) AS cases, count(t.name) AS migrated, count(*) FILTER (WHERE t.name IS NOT NULL AND status_id = 1) AS passed,
  count(*) FILTER (WHERE t.name IS NOT NULL AND status_id = 5) AS failed
FROM n LEFT JOIN t ON t.name = 'C' || n.id LEFT JOIN g ON g.case_id = n.id LEFT JOIN r ON r.case_id = n.id AND r.place = last_place
WHERE requirement <> '' GROUP BY requirement
