-- One row per project, issue type, field and option.
WITH it AS (SELECT project, unnest(issuetypes) AS t FROM target_fields),
f AS (SELECT project, t.name AS issue_type, unnest(map_keys(t.fields)) AS field_id, t.fields AS fields FROM it),
ff AS (SELECT project, issue_type, field_id, fields[field_id].name AS field_name,
         fields[field_id].allowedValues AS options FROM f),
o AS (SELECT project, issue_type, field_id, field_name, unnest(options) AS o, generate_subscripts(options, 1) - 1 AS position
      FROM ff WHERE len(options) > 0)
SELECT project, issue_type, field_id, field_name, position::INTEGER AS position, o.id AS option_id,
  coalesce(o.value, o.name, '?') AS label FROM o
UNION ALL
SELECT project, issue_type, field_id, field_name, NULL, NULL, NULL FROM ff WHERE coalesce(len(options), 0) = 0
