-- Step-repair verdict of every report row, numbered by seq.
WITH c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1), steps_raw AS (SELECT id AS case_id, unnest(steps) AS st, generate_subscripts(steps, 1) AS pos FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c),
steps_clean AS (SELECT case_id, pos, coalesce((CASE WHEN st.content IS NULL OR st.content = '' THEN st.content ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st.content, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END), '') AS action,
                  coalesce((CASE WHEN st.expected IS NULL OR st.expected = '' THEN st.expected ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st.expected, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END), '') AS result FROM steps_raw),
steps_kept AS (SELECT case_id, pos, CASE WHEN action = '' THEN ' * ' ELSE action END AS action, result
               FROM steps_clean WHERE action <> '' OR result <> ''),
cnt AS (SELECT c.id AS case_id, c.fetch_error, coalesce(len(c.steps), 0)::INTEGER AS total,
          (SELECT count(*) FROM steps_kept k WHERE k.case_id = c.id)::INTEGER AS effective FROM c),
r AS (SELECT row_number() OVER (ORDER BY seq) AS "row", seq, source_id, (CASE WHEN regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL WHEN left(regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1) IN ('C', 'c') THEN regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE 'C' || regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END) AS prefixed_id,
        upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS reported FROM migration_report),
t AS (SELECT key, seq AS iseq, lower(regexp_replace(source_ref, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ref,
        unnest(list_distinct(string_split_regex(lower(source_ref), '[^\w]+'))) AS tok
      FROM target_issues WHERE source_ref IS NOT NULL),
best AS (SELECT r.seq, arg_min(t.key, (t.ref <> t.tok, t.iseq)) AS key FROM r JOIN t ON t.tok = lower(r.prefixed_id)
         AND t.tok <> '' WHERE r.reported IS NULL OR r.reported = '' GROUP BY r.seq),
tgt AS (SELECT i.key, max(len(tt.steps)) AS steps, count(*) AS tests FROM target_issues i
        JOIN (SELECT * FROM target_tests QUALIFY row_number() OVER (PARTITION BY issue_id) = 1) tt ON tt.issue_id = i.issue_id
        GROUP BY i.key),
rm AS (SELECT entity_id, count(*) AS writes, count(*) FILTER (WHERE NOT coalesce((http_status = 200 AND NOT has_errors AND exception IS NULL), false)) AS refused FROM (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'remove_step' QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY ts DESC) = 1)))) GROUP BY entity_id), ad AS (SELECT entity_id, count(*) AS writes, count(*) FILTER (WHERE NOT coalesce((http_status = 200 AND NOT has_errors AND exception IS NULL), false)) AS refused FROM (SELECT *, coalesce(len(msgs), 0) > 0 AS has_errors,
   coalesce(len(list_filter(msgs, lambda m: contains(lower(m), 'already exists'))), 0) > 0 AS already,
   list_filter(msgs, lambda m: contains(lower(m), 'already exists'))[1] AS already_msg
 FROM (SELECT *,
  coalesce(json_type(jb, '$.data') IS NOT NULL AND json_type(jb, '$.data') <> 'NULL', false) AS has_data,
  CASE WHEN json_type(jb, '$.errors') = 'ARRAY' THEN json_extract_string(jb, '$.errors[*].message') END AS msgs,
  json_extract_string(jb, '$.key') AS rkey
 FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM (SELECT * FROM receipts WHERE kind = 'add_step' QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY ts DESC) = 1)))) GROUP BY entity_id),
j AS (SELECT r."row", r.source_id, (CASE WHEN regexp_full_match(substr(r.prefixed_id, 2), '[0-9]+') THEN TRY_CAST(substr(r.prefixed_id, 2) AS BIGINT) END) AS num,
        CASE WHEN r.reported IS NOT NULL AND r.reported <> '' THEN r.reported ELSE best.key END AS target_key FROM r
      LEFT JOIN best ON best.seq = r.seq),
k AS (SELECT j.*, cnt.case_id, cnt.fetch_error, cnt.total, cnt.effective, tgt.steps, tgt.tests, rm.writes AS removes,
        rm.refused AS remove_refused, ad.refused AS add_refused
      FROM j LEFT JOIN cnt ON cnt.case_id = j.num LEFT JOIN tgt ON tgt.key = j.target_key
      LEFT JOIN rm ON rm.entity_id = j.target_key LEFT JOIN ad ON ad.entity_id = j.target_key),
v AS (SELECT *, CASE WHEN num IS NULL THEN ['Skipped', 'failed'] WHEN target_key IS NULL THEN ['Skipped', 'not_found']
        WHEN tests IS NULL OR steps IS NULL THEN ['Error', 'failed'] WHEN fetch_error IS NOT NULL THEN ['Error', 'failed']
        WHEN case_id IS NULL OR effective = 0 THEN ['Skipped', 'no_source_steps']
        WHEN removes IS NULL THEN ['Planned', 'planned'] WHEN remove_refused > 0 THEN ['Remove Failed', 'remove_failed']
        WHEN add_refused > 0 THEN ['Add Failed', 'add_failed'] WHEN steps = effective THEN ['Steps Re-added', 'steps_readded']
        ELSE ['Steps Added (count mismatch)', 'partial_after_add'] END AS verdict FROM k)
SELECT "row"::INTEGER AS "row", source_id, target_key, steps::INTEGER AS steps_before, total AS source_total,
  effective AS source_effective, verdict[1] AS final_action, verdict[2] AS bucket FROM v
