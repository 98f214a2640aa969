-- Imputed and missing folds and mean imputed score per (type, task, framework).
WITH i AS ({impute_by_fold}), t AS (SELECT DISTINCT task, type FROM ({prepared}))
SELECT t.type, i.task, i.framework, count(*) FILTER (WHERE imputed) AS imputed_folds,
       count(*) FILTER (WHERE result IS NULL) AS missing_folds, avg(imp_score) AS mean_imp_score
FROM i LEFT JOIN t USING (task) GROUP BY ALL
