-- Folder creation and move status of every keyed report row.
WITH fr AS (SELECT entity_id, CASE WHEN http_status = 200 AND already THEN 'Already Exists' WHEN http_status = 200 AND has_folder AND NOT has_errors THEN 'Ensured'
        ELSE 'Failed' END AS reply FROM (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  coalesce(json_type(jb, '$.data.createFolder') IS NOT NULL AND json_type(jb, '$.data.createFolder') <> 'NULL', false) AS has_folder,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'create_folder' QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY ts DESC, op_id DESC) = 1))))),
mr AS (SELECT entity_id, coalesce((http_status = 200 AND has_data AND NOT has_errors AND exception IS NULL), false) AS moved FROM (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'move_test' QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY ts DESC, op_id DESC) = 1))))),
r AS (SELECT seq, upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS target_key, folder AS original_folder, '/' || array_to_string(list_filter(list_transform(string_split(coalesce(folder, ''), '/'), lambda seg: regexp_replace(regexp_replace(regexp_replace(seg, '[\\:*?"<>|\x00-\x1f]', '', 'g'), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), lambda seg: seg <> ''), '/') AS sanitised_folder,
        lower(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'nan', 'none') AS missing
      FROM migration_report WHERE target_key IS NOT NULL),
e AS (SELECT r.*, split_part(target_key, '-', 1) || ':' || sanitised_folder AS entity FROM r),
j AS (SELECT e.*, fr.reply, mr.moved FROM e LEFT JOIN fr ON fr.entity_id = e.entity LEFT JOIN mr ON mr.entity_id = e.target_key),
fst AS (SELECT entity, min(seq) AS first_seq FROM j WHERE NOT missing AND reply IN ('Ensured', 'Already Exists') GROUP BY entity),
v AS (SELECT j.*, CASE WHEN missing THEN '' WHEN reply IN ('Ensured', 'Already Exists') AND seq > fst.first_seq THEN 'Cached'
                       WHEN reply IS NULL THEN 'Planned' ELSE reply END AS folder_created
      FROM j LEFT JOIN fst USING (entity))
SELECT seq, target_key, original_folder, sanitised_folder, folder_created,
  CASE WHEN missing THEN 'Skipped' WHEN folder_created = 'Failed' THEN 'Failed' WHEN moved IS NULL THEN 'Planned'
       WHEN moved THEN 'Moved' ELSE 'Failed' END AS move_status
FROM v
