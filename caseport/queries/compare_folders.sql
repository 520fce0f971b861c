-- Tests wanted in every branch of the folder tree against those there.
WITH r AS (SELECT seq, folder, upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS key FROM migration_report),
p AS (SELECT 'wanted' AS side, key, '/' || array_to_string(list_filter(list_transform(string_split(coalesce(folder, ''), '/'), lambda seg: regexp_replace(regexp_replace(regexp_replace(seg, '[\\:*?"<>|\x00-\x1f]', '', 'g'), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), lambda seg: seg <> ''), '/') AS path
      FROM (SELECT * FROM r WHERE key NOT IN ('', 'NAN', 'NONE') QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
      UNION ALL SELECT 'actual', upper(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '/' || array_to_string(list_filter(list_transform(string_split(coalesce(folder, ''), '/'), lambda seg: regexp_replace(regexp_replace(regexp_replace(seg, '[\\:*?"<>|\x00-\x1f]', '', 'g'), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), lambda seg: seg <> ''), '/')
      FROM target_issues JOIN target_tests USING (issue_id) WHERE issue_type = 'Test'),
b AS (SELECT side, key, unnest(['/'] || CASE WHEN path = '/' THEN [] ELSE list_transform(range(2, len(string_split(path, '/')) + 1),
        lambda n: array_to_string(string_split(path, '/')[1:n], '/')) END) AS folder FROM p),
f AS (SELECT folder, key, bool_or(side = 'wanted') AS w, bool_or(side = 'actual') AS a FROM b GROUP BY folder, key)
SELECT folder, CASE WHEN folder = '/' THEN 0 ELSE len(string_split(folder, '/')) - 1 END::INT AS depth, count(*) FILTER (WHERE w) AS wanted, count(*) FILTER (WHERE a) AS actual,
  count(*) FILTER (WHERE w AND NOT a) AS missing, count(*) FILTER (WHERE a AND NOT w) AS extra
FROM f GROUP BY folder
