-- Key of each report row: reported, exact back-reference, or first loose match.
WITH r AS (SELECT seq, (CASE WHEN regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN NULL WHEN left(regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 1) IN ('C', 'c') THEN regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') ELSE 'C' || regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END) AS prefixed_id, upper(regexp_replace(target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS reported FROM migration_report),
t AS (SELECT key, seq AS iseq, lower(regexp_replace(source_ref, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS ref,
        unnest(list_distinct(string_split_regex(lower(source_ref), '[^\w]+'))) AS tok
      FROM target_issues WHERE source_ref IS NOT NULL),
best AS (SELECT r.seq, arg_min(t.key, (t.ref <> t.tok, t.iseq)) AS key, bool_or(t.ref = t.tok) AS exact_any,
           arg_min(t.ref = t.tok, (t.ref <> t.tok, t.iseq)) AS exact
         FROM r JOIN t ON t.tok = lower(r.prefixed_id) AND t.tok <> ''
         WHERE (r.reported IS NULL OR r.reported = '') GROUP BY r.seq)
SELECT r.seq, r.prefixed_id,
  CASE WHEN r.reported IS NOT NULL AND r.reported <> '' THEN r.reported ELSE best.key END AS target_key,
  CASE WHEN r.reported IS NOT NULL AND r.reported <> '' THEN 'reported' WHEN best.key IS NULL THEN 'none'
       WHEN best.exact THEN 'exact' ELSE 'loose' END AS match_kind
FROM r LEFT JOIN best ON best.seq = r.seq
