-- Sanitised folders of keyed report rows that no target test is in, with the rows wanting each.
WITH w AS (SELECT '/' || array_to_string(list_filter(list_transform(string_split(coalesce(folder, ''), '/'), lambda seg: regexp_replace(regexp_replace(regexp_replace(seg, '[\\:*?"<>|\x00-\x1f]', '', 'g'), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), lambda seg: seg <> ''), '/') AS folder FROM migration_report WHERE target_key IS NOT NULL)
SELECT folder, count(*)::BIGINT AS "rows" FROM w
WHERE folder NOT IN (SELECT folder FROM target_tests WHERE folder IS NOT NULL) GROUP BY ALL
