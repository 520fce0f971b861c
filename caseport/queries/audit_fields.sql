-- Per project, issue type and wanted field name: absent, no_options or has_options.
WITH it AS (SELECT project, unnest(issuetypes) AS t FROM target_fields),
wanted AS (SELECT * FROM (VALUES ('Priority'), ('Automation Status'), ('Test Level'), ('Device'), ('Squad')) v(field)),
x AS (SELECT project, t.name AS issue_type, t.fields AS fields, field FROM it, wanted),
y AS (SELECT *, list_min(list_filter(coalesce(map_keys(fields), []), lambda k: fields[k].name = field)) AS field_id FROM x)
SELECT project, issue_type, field,
  CASE WHEN field_id IS NULL THEN 'absent'
       WHEN coalesce(len(fields[field_id].allowedValues), 0) = 0 THEN 'no_options' ELSE 'has_options' END AS state,
  field_id, CASE WHEN field_id IS NULL THEN 0 ELSE coalesce(len(fields[field_id].allowedValues), 0) END::INTEGER AS options
FROM y
