-- Summary cells as text: mean score in %.6g form, marked with the number of imputed folds.
WITH i AS ({impute_by_fold}), t AS (SELECT DISTINCT task, type FROM ({prepared})),
g AS (SELECT t.type, i.task, i.framework, avg(i.score) AS mean_score, count(*) FILTER (WHERE imputed) AS imputed_folds
      FROM i LEFT JOIN t USING (task) GROUP BY ALL)
SELECT type, task, framework, mean_score, imputed_folds,
       CASE WHEN mean_score IS NULL THEN NULL
            WHEN imputed_folds > 0 THEN printf('%.6g', mean_score) || ' (' || imputed_folds || ')'
            ELSE printf('%.6g', mean_score) END AS cell
FROM g
