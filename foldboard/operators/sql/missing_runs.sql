-- Grid keys per (constraint, mode) over tasks x folds 0-9 x frameworks seen there, with no run.
WITH k AS (SELECT "constraint", mode, lower(task) AS task, fold, lower(framework) AS framework FROM run_results),
g AS (
  SELECT t."constraint", t.mode, t.task, f.fold::INT AS fold, w.framework
  FROM (SELECT DISTINCT "constraint", mode, task FROM k) t
  JOIN (SELECT DISTINCT "constraint", mode, framework FROM k) w USING ("constraint", mode), range(10) f(fold)
)
SELECT g."constraint", g.mode, g.task, g.fold, g.framework, 'missing' AS info
FROM g ANTI JOIN k USING ("constraint", mode, task, fold, framework)
