-- Missing folds 0-9 per framework, only for tasks that framework ran in the (constraint, mode).
WITH k AS (SELECT "constraint", mode, lower(task) AS task, fold, lower(framework) AS framework FROM run_results),
g AS (
  SELECT p."constraint", p.mode, p.task, f.fold::INT AS fold, p.framework
  FROM (SELECT DISTINCT "constraint", mode, task, framework FROM k) p, range(10) f(fold)
)
SELECT g."constraint", g.mode, g.task, g.fold, g.framework, 'missing' AS info
FROM g ANTI JOIN k USING ("constraint", mode, task, fold, framework)
