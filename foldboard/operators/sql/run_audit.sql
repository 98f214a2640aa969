-- Status of every key of the 1h8c/aws grid plus observed keys with other folds.
WITH k AS (
  SELECT lower(task) AS task, fold, lower(framework) AS framework, run_seq, info
  FROM run_results WHERE "constraint" = '1h8c' AND mode = 'aws'
), agg AS (
  SELECT task, fold, framework, count(*) AS source_rows, count(*) FILTER (WHERE info IS NOT NULL) AS failed_rows,
         arg_max(info IS NOT NULL, run_seq) AS last_failed
  FROM k GROUP BY ALL
), g AS (
  SELECT t.task, f.fold::INT AS fold, w.framework
  FROM (SELECT DISTINCT task FROM k) t, (SELECT DISTINCT framework FROM k) w, range(10) f(fold)
  UNION SELECT task, fold, framework FROM agg
)
SELECT g.task, g.fold, g.framework, coalesce(a.source_rows, 0) AS source_rows, coalesce(a.failed_rows, 0) AS failed_rows,
       CASE WHEN a.source_rows IS NULL THEN 'missing' WHEN a.last_failed THEN 'failed' ELSE 'done' END AS status
FROM g LEFT JOIN agg a USING (task, fold, framework)
