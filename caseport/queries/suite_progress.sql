-- Per suite: current cases, and how many are planned, created, failed, and created with every step write accepted.
WITH c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1), cr AS (SELECT entity_id AS case_ref, CASE WHEN coalesce(rkey, '') <> '' THEN rkey END AS tkey
        FROM (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'create_issue' QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY ts DESC, op_id DESC) = 1))))),
sr AS (SELECT entity_id, count(*) AS writes, count(*) FILTER (WHERE NOT coalesce((http_status = 200 AND NOT has_errors AND exception IS NULL), false)) AS refused FROM (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'add_step' QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY ts DESC) = 1)))) GROUP BY entity_id)
SELECT c.suite_id, count(*) AS cases,
       count(*) FILTER (WHERE cr.case_ref IS NULL) AS planned,
       count(*) FILTER (WHERE cr.tkey IS NOT NULL) AS created,
       count(*) FILTER (WHERE cr.case_ref IS NOT NULL AND cr.tkey IS NULL) AS failed,
       count(*) FILTER (WHERE cr.tkey IS NOT NULL AND sr.writes > 0 AND sr.refused = 0) AS with_steps
FROM c LEFT JOIN cr ON cr.case_ref = 'C' || c.id::VARCHAR LEFT JOIN sr ON sr.entity_id = cr.tkey
GROUP BY c.suite_id
