-- Moves, moved, failed and distinct folders ensured, from the last reply of each write.
WITH h AS (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind IN ('move_test', 'create_folder') QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY ts DESC) = 1))))
SELECT count(*) FILTER (WHERE kind = 'move_test')::BIGINT AS total,
  count(*) FILTER (WHERE kind = 'move_test' AND coalesce((http_status = 200 AND has_data AND NOT has_errors AND exception IS NULL), false))::BIGINT AS moved,
  (count(*) FILTER (WHERE kind = 'move_test') - count(*) FILTER (WHERE kind = 'move_test' AND coalesce((http_status = 200 AND has_data AND NOT has_errors AND exception IS NULL), false)))::BIGINT AS failed,
  count(DISTINCT entity_id) FILTER (WHERE kind = 'create_folder' AND ((has_data AND NOT has_errors) OR already))::BIGINT
    AS folders_ensured
FROM h
