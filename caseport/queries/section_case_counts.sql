-- Current cases per landed section, and per suite (section_id null).
WITH s AS (SELECT * FROM sections QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT s.suite_id, s.id AS section_id, (SELECT count(*) FROM c WHERE c.section_id = s.id)::BIGINT AS cases FROM s
UNION ALL
SELECT suite_id, NULL, sum(n)::BIGINT FROM (
  SELECT suite_id, 0 AS n FROM s UNION ALL SELECT suite_id, (section_id IS NOT NULL AND section_id IN (SELECT id FROM s WHERE id IS NOT NULL))::INT FROM c)
GROUP BY suite_id
