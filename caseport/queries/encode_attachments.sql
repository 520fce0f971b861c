-- Base64 payload, png name and MIME type of every usable attachment (last fetch).
SELECT attachment_id, to_base64(content) AS data, attachment_id || '.png' AS file_name, 'image/png' AS mime
FROM (SELECT * FROM attachments QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY fetched_at DESC) = 1) a WHERE content IS NOT NULL AND octet_length(content) > 0
