-- Folder-ensure replies, cached once an earlier reply ensured the same folder.
WITH h AS (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'create_folder')))),
f AS (SELECT op_id, ts, entity_id,
        ((coalesce(http_status = 200, false) AND has_data AND NOT has_errors) OR already) AS ok FROM h),
first_ok AS (SELECT entity_id, min((ts, op_id)) AS fst FROM f WHERE ok GROUP BY 1)
SELECT f.op_id, f.ts::TIMESTAMP AS ts, f.entity_id, f.ok, coalesce((f.ts, f.op_id) > first_ok.fst, false) AS cached
FROM f LEFT JOIN first_ok USING (entity_id)
