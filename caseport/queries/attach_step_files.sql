-- Usable files in link order and missing count of every step that links any.
WITH usable AS (SELECT attachment_id, octet_length(content)::BIGINT AS bytes FROM (SELECT * FROM attachments QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY fetched_at DESC) = 1) a WHERE octet_length(content) > 0),
s AS (SELECT id AS case_id, unnest(steps) AS st, generate_subscripts(steps, 1) AS position FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c),
l AS (SELECT case_id, position, regexp_extract_all(coalesce(st.content, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) ||
        regexp_extract_all(coalesce(st.expected, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) AS ids FROM s),
x AS (SELECT case_id, position, unnest(ids) AS attachment_id, generate_subscripts(ids, 1) AS i FROM l WHERE len(ids) > 0)
SELECT case_id, position::INTEGER AS position,
  coalesce(list(x.attachment_id ORDER BY i) FILTER (WHERE u.bytes IS NOT NULL), []) AS files,
  count(*) FILTER (WHERE u.bytes IS NULL)::INTEGER AS missing
FROM x LEFT JOIN usable u USING (attachment_id) GROUP BY case_id, position
