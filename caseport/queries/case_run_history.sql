-- Results of every case in the order of the tests.
WITH r AS (SELECT case_id, status_id, tested_on, seq, test_id, lag(status_id) OVER w AS before, row_number() OVER w AS place
      FROM (SELECT DISTINCT * FROM run_tests WHERE status_id IN (1, 2, 4, 5) AND case_id IS NOT NULL)
      WINDOW w AS (PARTITION BY case_id ORDER BY tested_on NULLS FIRST, seq, test_id)),
g AS (SELECT case_id, count(*) AS results, max(place) AS last_place, coalesce(max(place) FILTER (WHERE status_id <> 5), 0) AS sound_place,
        count(*) FILTER (WHERE before <> status_id) AS changes FROM r GROUP BY case_id)
SELECT c.id AS case_id, coalesce(results, 0)::BIGINT AS results, l.status_id AS last_status, l.tested_on AS last_tested,
  coalesce(changes, 0)::BIGINT AS changes, f.tested_on AS failing_since
FROM (SELECT DISTINCT id FROM cases) c LEFT JOIN g ON g.case_id = c.id LEFT JOIN r l ON l.case_id = c.id AND l.place = last_place
LEFT JOIN r f ON f.case_id = c.id AND f.place = sound_place + 1
