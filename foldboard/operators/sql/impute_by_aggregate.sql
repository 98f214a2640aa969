-- Missing folds filled with the mean of forestbaseline's values over the task, guarded per (task, framework).
WITH p AS ({prepared}),
d AS (SELECT task, avg(result) AS d_result, avg(score) AS d_score FROM p WHERE framework = 'forestbaseline' GROUP BY task),
j AS (
  SELECT p.*, d.d_result, d.d_score, count(p.result) OVER (PARTITION BY p.task, p.framework) AS nr,
         count(p.score) OVER (PARTITION BY p.task, p.framework) AS ns
  FROM p LEFT JOIN d ON p.task = d.task
)
SELECT task, fold, framework, result, score,
       coalesce(result, CASE WHEN nr > 0 THEN d_result END) AS imp_result,
       coalesce(score, CASE WHEN ns > 0 THEN d_score END) AS imp_score,
       result IS NULL AND coalesce(result, CASE WHEN nr > 0 THEN d_result END) IS NOT NULL AS imputed
FROM j
