-- Kept target steps of every current case, numbered 1.. in stored order.
WITH steps_raw AS (SELECT id AS case_id, unnest(steps) AS st, generate_subscripts(steps, 1) AS pos FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c),
steps_clean AS (SELECT case_id, pos, coalesce((CASE WHEN st.content IS NULL OR st.content = '' THEN st.content ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st.content, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END), '') AS action,
                  coalesce((CASE WHEN st.expected IS NULL OR st.expected = '' THEN st.expected ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st.expected, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END), '') AS result FROM steps_raw),
steps_kept AS (SELECT case_id, pos, CASE WHEN action = '' THEN ' * ' ELSE action END AS action, result
               FROM steps_clean WHERE action <> '' OR result <> '')
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY pos)::INTEGER AS position, action, '' AS data, result
FROM steps_kept
