-- Tests whose case was edited after their creation, with the columns in which the migrated version differs.
WITH v AS (SELECT DISTINCT ON (seq) * FROM cases),
now AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
t AS (SELECT i.issue_id, i.key, i.created, now.id, now.updated_on, now.seq FROM target_issues i
      JOIN now ON upper(regexp_replace(i.source_ref, '^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'C' || now.id
      WHERE i.issue_type = 'Test' AND now.updated_on > i.created),
old AS (SELECT t.issue_id AS of_issue, v.* FROM t JOIN v ON v.id = t.id AND v.updated_on <= t.created
        QUALIFY row_number() OVER (PARTITION BY t.issue_id ORDER BY v.seq DESC) = 1)
SELECT t.issue_id, t.key AS target_key, t.id AS case_id, t.updated_on,
  CASE WHEN old.id IS NOT NULL THEN list_filter([
         CASE WHEN now.alt_priority IS DISTINCT FROM old.alt_priority THEN 'alt_priority' END,
         CASE WHEN now.alt_squad IS DISTINCT FROM old.alt_squad THEN 'alt_squad' END,
         CASE WHEN now.auto_type IS DISTINCT FROM old.auto_type THEN 'auto_type' END,
         CASE WHEN now.automated IS DISTINCT FROM old.automated THEN 'automated' END,
         CASE WHEN now.brand IS DISTINCT FROM old.brand THEN 'brand' END,
         CASE WHEN now.description IS DISTINCT FROM old.description THEN 'description' END,
         CASE WHEN now.devices IS DISTINCT FROM old.devices THEN 'devices' END,
         CASE WHEN now.feature IS DISTINCT FROM old.feature THEN 'feature' END,
         CASE WHEN now.hardware IS DISTINCT FROM old.hardware THEN 'hardware' END,
         CASE WHEN now.id IS DISTINCT FROM old.id THEN 'id' END,
         CASE WHEN now.lead_review IS DISTINCT FROM old.lead_review THEN 'lead_review' END,
         CASE WHEN now.preconds IS DISTINCT FROM old.preconds THEN 'preconds' END,
         CASE WHEN now.priority_id IS DISTINCT FROM old.priority_id THEN 'priority_id' END,
         CASE WHEN now.project IS DISTINCT FROM old.project THEN 'project' END,
         CASE WHEN now.refs IS DISTINCT FROM old.refs THEN 'refs' END,
         CASE WHEN now.section_id IS DISTINCT FROM old.section_id THEN 'section_id' END,
         CASE WHEN now.squad IS DISTINCT FROM old.squad THEN 'squad' END,
         CASE WHEN now.steps IS DISTINCT FROM old.steps THEN 'steps' END,
         CASE WHEN now.suite_id IS DISTINCT FROM old.suite_id THEN 'suite_id' END,
         CASE WHEN now.title IS DISTINCT FROM old.title THEN 'title' END,
         CASE WHEN now.type_id IS DISTINCT FROM old.type_id THEN 'type_id' END], lambda c: c IS NOT NULL) END AS changed
FROM t JOIN now ON now.id = t.id LEFT JOIN old ON old.of_issue = t.issue_id
