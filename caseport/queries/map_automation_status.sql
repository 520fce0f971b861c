-- Target automation status of every current case.
WITH maps AS (SELECT DISTINCT map_name, code, value, ord FROM mappings), prof AS (SELECT substr(map_name, 9) AS setting, code AS project, value FROM maps WHERE starts_with(map_name, 'profile.')), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.id AS case_id, c.project, (CASE WHEN am.value IS NULL OR NOT EXISTS (SELECT 1 FROM maps WHERE map_name = am.value) THEN '10600'
   ELSE coalesce((SELECT value FROM maps WHERE map_name = am.value AND code = coalesce(((CASE WHEN ac.value = 'type_id' THEN c.type_id WHEN ac.value = 'priority_id' THEN c.priority_id WHEN ac.value = 'alt_priority' THEN c.alt_priority WHEN ac.value = 'automated' THEN c.automated WHEN ac.value = 'auto_type' THEN c.auto_type WHEN ac.value = 'brand' THEN c.brand WHEN ac.value = 'feature' THEN c.feature WHEN ac.value = 'lead_review' THEN c.lead_review WHEN ac.value = 'hardware' THEN c.hardware WHEN ac.value = 'squad' THEN c.squad WHEN ac.value = 'alt_squad' THEN c.alt_squad END))::VARCHAR, 'None')),
                 (SELECT arg_min(value, (ord, code)) FROM maps WHERE map_name = am.value)) END) AS automation_status
FROM c
LEFT JOIN prof pc ON pc.setting = 'priority_column' AND pc.project = c.project
LEFT JOIN prof ac ON ac.setting = 'automation_column' AND ac.project = c.project
LEFT JOIN prof am ON am.setting = 'automation_map' AND am.project = c.project
LEFT JOIN prof fg ON fg.setting = 'field_group' AND fg.project = c.project
LEFT JOIN prof sc ON sc.setting = 'squad_column' AND sc.project = c.project
LEFT JOIN prof sm ON sm.setting = 'squad_map' AND sm.project = c.project
