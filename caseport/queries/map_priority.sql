-- Target priority of every current case.
WITH maps AS (SELECT DISTINCT map_name, code, value, ord FROM mappings), prof AS (SELECT substr(map_name, 9) AS setting, code AS project, value FROM maps WHERE starts_with(map_name, 'profile.')), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.id AS case_id, c.project, (SELECT coalesce(
   (SELECT value FROM maps WHERE map_name = 'priority' AND code = coalesce((CASE WHEN pc.value IS NULL THEN c.priority_id ELSE (CASE WHEN pc.value = 'type_id' THEN c.type_id WHEN pc.value = 'priority_id' THEN c.priority_id WHEN pc.value = 'alt_priority' THEN c.alt_priority WHEN pc.value = 'automated' THEN c.automated WHEN pc.value = 'auto_type' THEN c.auto_type WHEN pc.value = 'brand' THEN c.brand WHEN pc.value = 'feature' THEN c.feature WHEN pc.value = 'lead_review' THEN c.lead_review WHEN pc.value = 'hardware' THEN c.hardware WHEN pc.value = 'squad' THEN c.squad WHEN pc.value = 'alt_squad' THEN c.alt_squad END) END)::VARCHAR, 'None')),
   (SELECT value FROM maps WHERE map_name = 'priority' AND code = '2'))) AS priority
FROM c
LEFT JOIN prof pc ON pc.setting = 'priority_column' AND pc.project = c.project
LEFT JOIN prof ac ON ac.setting = 'automation_column' AND ac.project = c.project
LEFT JOIN prof am ON am.setting = 'automation_map' AND am.project = c.project
LEFT JOIN prof fg ON fg.setting = 'field_group' AND fg.project = c.project
LEFT JOIN prof sc ON sc.setting = 'squad_column' AND sc.project = c.project
LEFT JOIN prof sm ON sm.setting = 'squad_map' AND sm.project = c.project
