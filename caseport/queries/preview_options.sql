-- First five options of every custom field as id=label.
WITH it AS (SELECT project, unnest(issuetypes) AS t FROM target_fields),
f AS (SELECT project, t.name AS issue_type, unnest(map_keys(t.fields)) AS field_id, t.fields AS fields FROM it),
ff AS (SELECT project, issue_type, field_id, fields[field_id].name AS field_name,
         fields[field_id].allowedValues AS options FROM f)
SELECT project, issue_type, field_id, field_name AS name, coalesce(len(options), 0)::INTEGER AS option_count,
  array_to_string(list_transform(coalesce(options, [])[1:5],
    lambda o: coalesce(o.id, 'None') || '=' || coalesce(o.value, o.name, '?')), ', ') AS preview
FROM ff WHERE starts_with(field_id, 'customfield_')
