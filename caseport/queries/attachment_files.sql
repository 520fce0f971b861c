-- File name from the disposition header, size and refetch flag of every attachment (last fetch).
WITH a AS (SELECT * FROM attachments QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY fetched_at DESC) = 1),
p AS (SELECT *, regexp_extract(content_disposition, '(?i)(?:^|;)\s*filename\s*=\s*("[^"]*"|[^;]*)', 1) AS plain,
        trim(regexp_replace(regexp_extract(content_disposition, '(?i)(?:^|;)\s*filename\*\s*=\s*([^;]*)', 1),
             '^[^'']*''[^'']*''', '')) AS ext FROM a)
SELECT attachment_id,
  coalesce(CASE WHEN trim(replace(plain, '"', '')) <> '' AND plain <> '' THEN trim(replace(plain, '"', '')) END,
           CASE WHEN ext <> '' THEN url_decode(ext) END, attachment_id) AS file_name,
  octet_length(content)::BIGINT AS size,
  coalesce(starts_with(lower(content_type), 'text/html') OR content IS NULL OR octet_length(content) = 0, false) AS refetch
FROM p
