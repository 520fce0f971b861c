-- Plain text of the description and preconditions of every current case.
SELECT id AS case_id, (CASE WHEN description IS NULL OR description = '' THEN description ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(description, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END) AS description, (CASE WHEN preconds IS NULL OR preconds = '' THEN preconds ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(preconds, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END) AS preconditions FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c
