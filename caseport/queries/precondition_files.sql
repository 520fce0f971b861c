-- One upload per distinct (case, usable file) linked from preconditions.
WITH usable AS (SELECT attachment_id, octet_length(content)::BIGINT AS bytes FROM (SELECT * FROM attachments QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY fetched_at DESC) = 1) a WHERE octet_length(content) > 0),
r AS (SELECT DISTINCT id AS case_id, unnest(regexp_extract_all(coalesce(preconds, ''), 'index\.php\?/attachments/get/([A-Za-z0-9_-]+)', 1)) AS attachment_id
      FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c)
SELECT r.case_id, r.attachment_id, 'prerequisite_' || r.attachment_id || '.png' AS upload_name, u.bytes
FROM r JOIN usable u USING (attachment_id)
