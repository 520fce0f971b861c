-- The case that replies, reports or titles name for every test without one.
WITH c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
t AS (SELECT DISTINCT issue_id, key AS target_key, upper(regexp_replace(key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k, summary FROM target_issues
      WHERE issue_type = 'Test' AND NOT coalesce(len(list_filter(regexp_split_to_array(source_ref, '\W+'), lambda w: regexp_full_match(w, '[Cc][0-9]+'))) > 0, false)),
p AS (SELECT target_key, regexp_replace(source_id, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS own FROM migration_report),
e AS (SELECT issue_id, 1 AS rank, c.id FROM t JOIN receipts r ON kind = 'create_issue' AND json_valid(body)
        AND upper(regexp_replace(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.key') END, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = k JOIN c ON entity_id = 'C' || c.id
      UNION SELECT issue_id, 2, c.id FROM t JOIN p ON upper(regexp_replace(p.target_key, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = k
        JOIN c ON TRY_CAST(regexp_extract(own, '^[Cc]?([0-9]+)$', 1) AS BIGINT) = c.id
      UNION SELECT issue_id, 3, c.id FROM t JOIN c ON replace(replace(title, chr(13), ''), chr(10), ' ') = summary WHERE regexp_replace(summary, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''),
b AS (SELECT issue_id, rank, count(*) AS candidates, min(id) AS id FROM e GROUP BY issue_id, rank QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY rank) = 1)
SELECT issue_id, target_key, CASE WHEN candidates = 1 THEN id END AS case_id, ['reply', 'report', 'title'][rank] AS evidence, coalesce(candidates, 0) AS candidates
FROM t LEFT JOIN b USING (issue_id)
