-- Options of customfield_20100 starting with 'Priority >'; options of other fields pass.
WITH it AS (SELECT project, unnest(issuetypes) AS t FROM target_fields),
f AS (SELECT project, t.name AS issue_type, unnest(map_keys(t.fields)) AS field_id, t.fields AS fields FROM it),
ff AS (SELECT project, issue_type, field_id, fields[field_id].name AS field_name,
         fields[field_id].allowedValues AS options FROM f),
o AS (SELECT project, issue_type, field_id, unnest(options) AS o, generate_subscripts(options, 1) - 1 AS position
      FROM ff WHERE len(options) > 0)
SELECT project, issue_type, field_id, position::INTEGER AS position, coalesce(o.value, o.name, '?') AS label FROM o
WHERE field_id <> 'customfield_20100' OR starts_with(coalesce(o.value, o.name, '?'), 'Priority >')
