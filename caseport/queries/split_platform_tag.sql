-- Platform and untagged title of every run result.
SELECT seq,
  CASE WHEN contains(title, '[DESKTOP WEB]') THEN 'desktop' WHEN contains(title, '[PHONE LARGE]') THEN 'mobile'
       ELSE 'other' END AS platform,
  CASE WHEN contains(title, '[DESKTOP WEB]') THEN regexp_replace(replace(title, '[DESKTOP WEB]', ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
       WHEN contains(title, '[PHONE LARGE]') THEN regexp_replace(replace(title, '[PHONE LARGE]', ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
       ELSE title END AS title
FROM run_tests
