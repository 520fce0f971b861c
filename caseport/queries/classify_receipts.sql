-- One outcome and reason per write, from its last reply.
WITH h AS (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY ts DESC) = 1)))),
o AS (SELECT *, coalesce(CASE WHEN kind = 'upload_attachment' THEN http_status IN (200, 201)
                              ELSE http_status = 200 END, false) AS allowed FROM h)
SELECT op_id, kind, entity_id, op_seq,
  CASE WHEN exception IS NOT NULL THEN 'error' WHEN NOT allowed THEN 'error' WHEN already THEN 'already_exists'
       WHEN has_errors THEN 'failed'
       WHEN kind = 'create_issue' THEN CASE WHEN coalesce(rkey, '') <> '' THEN 'success' ELSE 'failed' END
       WHEN kind = 'upload_attachment' THEN 'success' WHEN has_data THEN 'success' ELSE 'failed' END AS outcome,
  CASE WHEN exception IS NOT NULL THEN exception
       WHEN NOT allowed THEN 'HTTP ' || coalesce(http_status::VARCHAR, 'null')
       WHEN already THEN already_msg WHEN has_errors THEN msgs[1]
       WHEN kind = 'create_issue' THEN CASE WHEN coalesce(rkey, '') <> '' THEN NULL ELSE 'no key' END
       WHEN kind = 'upload_attachment' THEN NULL WHEN has_data THEN NULL ELSE 'empty response' END AS reason,
  CASE WHEN kind = 'create_issue' AND exception IS NULL AND allowed AND NOT already AND NOT has_errors
        AND coalesce(rkey, '') <> '' THEN rkey END AS target_key
FROM o
