-- Task ids with several lower-cased names, and names with several task ids.
WITH p AS (
  SELECT TRY_CAST(CASE WHEN starts_with(id, 'bench.example') THEN split_part(id, '/', 3) ELSE id END AS BIGINT) AS task_id,
         lower(task) AS task FROM run_results
), q AS (SELECT * FROM p WHERE task_id IS NOT NULL)
SELECT 'id' AS kind, CAST(task_id AS VARCHAR) AS key, list_sort(list(DISTINCT task)) AS variants, count(*) AS rows
FROM q GROUP BY task_id HAVING count(DISTINCT task) >= 2
UNION ALL
SELECT 'task', task, list_sort(list(DISTINCT CAST(task_id AS VARCHAR))), count(*)
FROM q GROUP BY task HAVING count(DISTINCT task_id) >= 2
