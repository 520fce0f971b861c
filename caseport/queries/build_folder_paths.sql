-- Cleaned root-to-node path and depth of every current section.
WITH RECURSIVE s AS (SELECT * FROM sections QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
n AS (SELECT id, parent_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(name, ''), '["'']', '', 'g'), '[\\/]', ' or ', 'g'), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*>[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*', '/', 'g'), '[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS label FROM s),
tree(id, path, depth) AS (
  SELECT id, label, 0 FROM n WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM n)
  UNION ALL
  SELECT c.id, CASE WHEN t.path = '' THEN c.label ELSE t.path || '/' || c.label END, t.depth + 1
  FROM n c JOIN tree t ON c.parent_id = t.id WHERE t.depth < 100000)
SELECT id AS section_id, path, depth::INTEGER AS depth FROM tree
