-- Catalog names in task-name form and whether a run uses that exact task name.
WITH k AS (SELECT task_id, name, regexp_replace(lower(name), '[^\pL\pN_-]', '_', 'g') AS name_key FROM task_qualities)
SELECT task_id, name, name_key, name_key IN (SELECT lower(task) FROM run_results) AS matched FROM k
