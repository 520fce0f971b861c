-- First run of every plan entry.
SELECT plan_id, entry_id, arg_min(id, (entry_pos IS NULL, entry_pos, id)) AS run_id, arg_min(name, (entry_pos IS NULL, entry_pos, id)) AS run_name,
  arg_min(suite_id, (entry_pos IS NULL, entry_pos, id)) AS suite_id
FROM runs WHERE plan_id IS NOT NULL AND entry_id IS NOT NULL GROUP BY ALL
