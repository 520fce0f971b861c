-- Whole target test record of every current case with a title.
WITH maps AS (SELECT DISTINCT map_name, code, value, ord FROM mappings), prof AS (SELECT substr(map_name, 9) AS setting, code AS project, value FROM maps WHERE starts_with(map_name, 'profile.')), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.id AS case_id, replace(replace(c.title, chr(13), ''), chr(10), ' ') AS summary,
  (CASE WHEN c.description IS NULL OR c.description = '' THEN c.description ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(c.description, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END) AS description, (CASE WHEN c.preconds IS NULL OR c.preconds = '' THEN c.preconds ELSE array_to_string(list_filter(list_transform(string_split_regex(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(c.preconds, '(?s)<!--.*?(-->|$)', '', 'g'), '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'), '(?is)<style\b[^>]*>.*?(</style\s*>|$)', '', 'g'), '<[A-Za-z/!?][^>]*>', chr(10), 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&copy;', chr(169)), '&middot;', chr(183)), '&#233;', chr(233)), '&amp;', '&'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]| {2}'), lambda p: regexp_replace(p, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda p: p <> ''), chr(10)) END) AS preconditions,
  'S' || c.suite_id::VARCHAR AS suite_ref, 'C' || c.id::VARCHAR AS case_ref, c.refs,
  (SELECT coalesce(
   (SELECT value FROM maps WHERE map_name = 'priority' AND code = coalesce((CASE WHEN pc.value IS NULL THEN c.priority_id ELSE (CASE WHEN pc.value = 'type_id' THEN c.type_id WHEN pc.value = 'priority_id' THEN c.priority_id WHEN pc.value = 'alt_priority' THEN c.alt_priority WHEN pc.value = 'automated' THEN c.automated WHEN pc.value = 'auto_type' THEN c.auto_type WHEN pc.value = 'brand' THEN c.brand WHEN pc.value = 'feature' THEN c.feature WHEN pc.value = 'lead_review' THEN c.lead_review WHEN pc.value = 'hardware' THEN c.hardware WHEN pc.value = 'squad' THEN c.squad WHEN pc.value = 'alt_squad' THEN c.alt_squad END) END)::VARCHAR, 'None')),
   (SELECT value FROM maps WHERE map_name = 'priority' AND code = '2'))) AS priority, (CASE WHEN am.value IS NULL OR NOT EXISTS (SELECT 1 FROM maps WHERE map_name = am.value) THEN '10600'
   ELSE coalesce((SELECT value FROM maps WHERE map_name = am.value AND code = coalesce(((CASE WHEN ac.value = 'type_id' THEN c.type_id WHEN ac.value = 'priority_id' THEN c.priority_id WHEN ac.value = 'alt_priority' THEN c.alt_priority WHEN ac.value = 'automated' THEN c.automated WHEN ac.value = 'auto_type' THEN c.auto_type WHEN ac.value = 'brand' THEN c.brand WHEN ac.value = 'feature' THEN c.feature WHEN ac.value = 'lead_review' THEN c.lead_review WHEN ac.value = 'hardware' THEN c.hardware WHEN ac.value = 'squad' THEN c.squad WHEN ac.value = 'alt_squad' THEN c.alt_squad END))::VARCHAR, 'None')),
                 (SELECT arg_min(value, (ord, code)) FROM maps WHERE map_name = am.value)) END) AS automation_status, (CASE WHEN c.type_id = 1 THEN (SELECT value FROM maps WHERE map_name = 'test_level' AND code = '1')
   ELSE (SELECT value FROM maps WHERE map_name = 'test_level' AND code = '6') END) AS test_level,
  CASE WHEN fg.value = 'brand' THEN (SELECT value FROM maps WHERE map_name = 'device' AND code = (CASE WHEN coalesce(len(c.devices), 0) = 0 THEN '0' WHEN len(c.devices) >= 2 THEN '13'
   WHEN c.devices[1] IN (1, 2, 4, 5) THEN '1' WHEN c.devices[1] = 3 THEN '3' END)) END AS device,
  CASE WHEN fg.value = 'brand' THEN [replace(coalesce((SELECT value FROM maps WHERE map_name = 'brand' AND code = c.brand::VARCHAR), 'Unknown'), ' ', '_')] END AS labels,
  CASE WHEN fg.value = 'brand' THEN (CASE WHEN c.feature IS NULL OR c.feature = 0 THEN ''
   ELSE coalesce((SELECT value FROM maps WHERE map_name = 'feature' AND code = c.feature::VARCHAR), '') END) END AS feature,
  CASE WHEN fg.value = 'ownership' THEN coalesce((SELECT value FROM maps WHERE map_name = 'lead_sign_off' AND code = coalesce((c.lead_review)::VARCHAR, 'None')), '-1') END AS sign_off,
  CASE WHEN fg.value = 'ownership' THEN coalesce((SELECT value FROM maps WHERE map_name = 'hardware_dependent' AND code = coalesce((c.hardware)::VARCHAR, 'None')), '-1') END AS hardware,
  CASE WHEN fg.value = 'ownership' THEN (CASE WHEN sm.value IS NULL THEN '-1'
   ELSE coalesce((SELECT value FROM maps WHERE map_name = sm.value AND code = coalesce(((CASE WHEN sc.value = 'type_id' THEN c.type_id WHEN sc.value = 'priority_id' THEN c.priority_id WHEN sc.value = 'alt_priority' THEN c.alt_priority WHEN sc.value = 'automated' THEN c.automated WHEN sc.value = 'auto_type' THEN c.auto_type WHEN sc.value = 'brand' THEN c.brand WHEN sc.value = 'feature' THEN c.feature WHEN sc.value = 'lead_review' THEN c.lead_review WHEN sc.value = 'hardware' THEN c.hardware WHEN sc.value = 'squad' THEN c.squad WHEN sc.value = 'alt_squad' THEN c.alt_squad END))::VARCHAR, 'None')), '-1') END) END AS squad
FROM c
LEFT JOIN prof pc ON pc.setting = 'priority_column' AND pc.project = c.project
LEFT JOIN prof ac ON ac.setting = 'automation_column' AND ac.project = c.project
LEFT JOIN prof am ON am.setting = 'automation_map' AND am.project = c.project
LEFT JOIN prof fg ON fg.setting = 'field_group' AND fg.project = c.project
LEFT JOIN prof sc ON sc.setting = 'squad_column' AND sc.project = c.project
LEFT JOIN prof sm ON sm.setting = 'squad_map' AND sm.project = c.project
WHERE c.title IS NOT NULL
