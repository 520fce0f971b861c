-- Brand labels and feature of cases of brand-group projects.
WITH maps AS (SELECT DISTINCT map_name, code, value, ord FROM mappings), prof AS (SELECT substr(map_name, 9) AS setting, code AS project, value FROM maps WHERE starts_with(map_name, 'profile.')), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.id AS case_id, [replace(coalesce((SELECT value FROM maps WHERE map_name = 'brand' AND code = c.brand::VARCHAR), 'Unknown'), ' ', '_')] AS labels, (CASE WHEN c.feature IS NULL OR c.feature = 0 THEN ''
   ELSE coalesce((SELECT value FROM maps WHERE map_name = 'feature' AND code = c.feature::VARCHAR), '') END) AS feature
FROM c
LEFT JOIN prof pc ON pc.setting = 'priority_column' AND pc.project = c.project
LEFT JOIN prof ac ON ac.setting = 'automation_column' AND ac.project = c.project
LEFT JOIN prof am ON am.setting = 'automation_map' AND am.project = c.project
LEFT JOIN prof fg ON fg.setting = 'field_group' AND fg.project = c.project
LEFT JOIN prof sc ON sc.setting = 'squad_column' AND sc.project = c.project
LEFT JOIN prof sm ON sm.setting = 'squad_map' AND sm.project = c.project
WHERE fg.value = 'brand'
