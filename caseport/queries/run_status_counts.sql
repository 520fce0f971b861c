-- Tests per run and mapped status name.
WITH m AS (SELECT DISTINCT * FROM (SELECT code, split_part(value, '|', 1) AS sid, split_part(value, '|', 2) AS sname
  FROM mappings WHERE map_name = 'run_status')),
t AS (SELECT * FROM run_tests QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY seq DESC) = 1)
SELECT t.run_id, coalesce(m.sname, 'UNKNOWN') AS status, count(*)::BIGINT AS tests
FROM t LEFT JOIN m ON m.code = t.status_id::VARCHAR GROUP BY ALL
