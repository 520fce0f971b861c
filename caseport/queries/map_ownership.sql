-- Sign-off, hardware and squad of cases of ownership-group projects.
WITH maps AS (SELECT DISTINCT map_name, code, value, ord FROM mappings), prof AS (SELECT substr(map_name, 9) AS setting, code AS project, value FROM maps WHERE starts_with(map_name, 'profile.')), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.id AS case_id, coalesce((SELECT value FROM maps WHERE map_name = 'lead_sign_off' AND code = coalesce((c.lead_review)::VARCHAR, 'None')), '-1') AS sign_off, coalesce((SELECT value FROM maps WHERE map_name = 'hardware_dependent' AND code = coalesce((c.hardware)::VARCHAR, 'None')), '-1') AS hardware, (CASE WHEN sm.value IS NULL THEN '-1'
   ELSE coalesce((SELECT value FROM maps WHERE map_name = sm.value AND code = coalesce(((CASE WHEN sc.value = 'type_id' THEN c.type_id WHEN sc.value = 'priority_id' THEN c.priority_id WHEN sc.value = 'alt_priority' THEN c.alt_priority WHEN sc.value = 'automated' THEN c.automated WHEN sc.value = 'auto_type' THEN c.auto_type WHEN sc.value = 'brand' THEN c.brand WHEN sc.value = 'feature' THEN c.feature WHEN sc.value = 'lead_review' THEN c.lead_review WHEN sc.value = 'hardware' THEN c.hardware WHEN sc.value = 'squad' THEN c.squad WHEN sc.value = 'alt_squad' THEN c.alt_squad END))::VARCHAR, 'None')), '-1') END) AS squad
FROM c
LEFT JOIN prof pc ON pc.setting = 'priority_column' AND pc.project = c.project
LEFT JOIN prof ac ON ac.setting = 'automation_column' AND ac.project = c.project
LEFT JOIN prof am ON am.setting = 'automation_map' AND am.project = c.project
LEFT JOIN prof fg ON fg.setting = 'field_group' AND fg.project = c.project
LEFT JOIN prof sc ON sc.setting = 'squad_column' AND sc.project = c.project
LEFT JOIN prof sm ON sm.setting = 'squad_map' AND sm.project = c.project
WHERE fg.value = 'ownership'
