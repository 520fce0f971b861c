-- Distinct linked attachment ids, whether fetched, and how many current cases link each.
WITH refs AS (SELECT DISTINCT id AS case_id, unnest(list_distinct(
    regexp_extract_all(coalesce(description, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) || regexp_extract_all(coalesce(preconds, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) ||
    flatten(list_transform(coalesce(steps, []), lambda s: regexp_extract_all(coalesce(s.content, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1) ||
                                                   regexp_extract_all(coalesce(s.expected, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1))))) AS attachment_id
  FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c)
SELECT attachment_id, attachment_id IN (SELECT attachment_id FROM attachments) AS fetched, count(*)::BIGINT AS cases
FROM refs GROUP BY attachment_id
