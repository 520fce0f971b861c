-- Target status id and name of every run result.
WITH m AS (SELECT code, split_part(value, '|', 1) AS sid, split_part(value, '|', 2) AS sname
  FROM mappings WHERE map_name = 'run_status')
SELECT t.seq, t.test_id, t.status_id, TRY_CAST(m.sid AS INTEGER) AS target_status_id, m.sname AS target_status_name,
  CASE WHEN m.code IS NULL THEN 'unknown status' END AS error
FROM run_tests t LEFT JOIN (SELECT DISTINCT * FROM m) m ON m.code = t.status_id::VARCHAR
