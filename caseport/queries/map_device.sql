-- Device kind and option id of every current case.
WITH maps AS (SELECT DISTINCT map_name, code, value, ord FROM mappings), prof AS (SELECT substr(map_name, 9) AS setting, code AS project, value FROM maps WHERE starts_with(map_name, 'profile.')), c AS (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT c.id AS case_id, (CASE WHEN coalesce(len(c.devices), 0) = 0 THEN 'none' WHEN len(c.devices) >= 2 THEN 'both'
   WHEN c.devices[1] IN (1, 2, 4, 5) THEN 'mobile' WHEN c.devices[1] = 3 THEN 'desktop' END) AS kind, (SELECT value FROM maps WHERE map_name = 'device' AND code = (CASE WHEN coalesce(len(c.devices), 0) = 0 THEN '0' WHEN len(c.devices) >= 2 THEN '13'
   WHEN c.devices[1] IN (1, 2, 4, 5) THEN '1' WHEN c.devices[1] = 3 THEN '3' END)) AS option_id, CASE WHEN (CASE WHEN coalesce(len(c.devices), 0) = 0 THEN 'none' WHEN len(c.devices) >= 2 THEN 'both'
   WHEN c.devices[1] IN (1, 2, 4, 5) THEN 'mobile' WHEN c.devices[1] = 3 THEN 'desktop' END) IS NULL THEN 'unknown device' END AS error
FROM c
LEFT JOIN prof pc ON pc.setting = 'priority_column' AND pc.project = c.project
LEFT JOIN prof ac ON ac.setting = 'automation_column' AND ac.project = c.project
LEFT JOIN prof am ON am.setting = 'automation_map' AND am.project = c.project
LEFT JOIN prof fg ON fg.setting = 'field_group' AND fg.project = c.project
LEFT JOIN prof sc ON sc.setting = 'squad_column' AND sc.project = c.project
LEFT JOIN prof sm ON sm.setting = 'squad_map' AND sm.project = c.project
