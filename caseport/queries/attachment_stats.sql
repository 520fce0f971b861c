-- Per linking case: files referenced, usable, and usable over 500 KB.
WITH refs AS (SELECT DISTINCT id AS case_id, unnest(list_distinct(
    regexp_extract_all(coalesce(description, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) || regexp_extract_all(coalesce(preconds, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) ||
    flatten(list_transform(coalesce(steps, []), lambda s: regexp_extract_all(coalesce(s.content, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) ||
                                                   regexp_extract_all(coalesce(s.expected, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1))))) AS attachment_id
  FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c), usable AS (SELECT attachment_id, octet_length(content)::BIGINT AS bytes FROM (SELECT * FROM attachments QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY fetched_at DESC) = 1) a WHERE octet_length(content) > 0)
SELECT r.case_id, count(*)::INTEGER AS referenced, count(u.bytes)::INTEGER AS available,
  count(*) FILTER (WHERE u.bytes > 500 * 1024)::INTEGER AS over_limit
FROM refs r LEFT JOIN usable u USING (attachment_id) GROUP BY r.case_id
