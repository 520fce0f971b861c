-- Per migrated test (back-reference naming one current case exactly), every position where the target step
-- differs from the cleaned source step: changed, missing from the target, or extra in the target.
WITH c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
steps_raw AS (SELECT id AS case_id, unnest(steps) AS st, generate_subscripts(steps, 1) AS pos FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c),
steps_clean AS (SELECT case_id, pos, coalesce((CASE WHEN st.content IS NULL OR st.content = '' THEN st.content ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st.content, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END), '') AS action,
                  coalesce((CASE WHEN st.expected IS NULL OR st.expected = '' THEN st.expected ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st.expected, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END), '') AS result FROM steps_raw),
steps_kept AS (SELECT case_id, pos, CASE WHEN action = '' THEN ' * ' ELSE action END AS action, result
               FROM steps_clean WHERE action <> '' OR result <> ''),
src AS (SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY pos) AS position, action, '' AS data, result FROM steps_kept),
tt AS (SELECT DISTINCT ON (issue_id) issue_id, steps FROM target_tests WHERE steps IS NOT NULL),
link AS (SELECT i.issue_id, i.key, c.id AS case_id
         FROM target_issues i JOIN c ON regexp_replace(i.source_ref, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'C' || c.id::VARCHAR
         WHERE i.issue_id IN (SELECT issue_id FROM tt)),
s AS (SELECT l.issue_id, l.key, l.case_id, src.position, src.action, src.data, src.result FROM link l JOIN src ON src.case_id = l.case_id),
t AS (SELECT l.issue_id, l.key, l.case_id, g.i AS position, tt.steps[g.i].action AS action, tt.steps[g.i].data AS data,
             tt.steps[g.i].result AS result
      FROM link l JOIN tt ON tt.issue_id = l.issue_id, LATERAL (SELECT unnest(range(1, coalesce(len(tt.steps), 0) + 1)) AS i) g),
j AS (SELECT coalesce(s.issue_id, t.issue_id) AS issue_id, coalesce(s.key, t.key) AS key, coalesce(s.case_id, t.case_id) AS case_id,
             coalesce(s.position, t.position) AS position,
             CASE WHEN t.issue_id IS NULL THEN 'missing' WHEN s.issue_id IS NULL THEN 'extra'
                  WHEN s.action IS DISTINCT FROM t.action OR s.data IS DISTINCT FROM t.data OR s.result IS DISTINCT FROM t.result
                  THEN 'changed' END AS drift,
             s.action AS source_action, t.action AS target_action, s.result AS source_result, t.result AS target_result
      FROM s FULL OUTER JOIN t ON s.issue_id = t.issue_id AND s.position = t.position)
SELECT * FROM j WHERE drift IS NOT NULL
