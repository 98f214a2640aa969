-- Missing folds filled with 0, guarded per (task, framework).
WITH p AS ({prepared}),
j AS (SELECT p.*, count(result) OVER (PARTITION BY task, framework) AS nr, count(score) OVER (PARTITION BY task, framework) AS ns FROM p)
SELECT task, fold, framework, result, score,
       coalesce(result, CASE WHEN nr > 0 THEN 0.0 END) AS imp_result,
       coalesce(score, CASE WHEN ns > 0 THEN 0.0 END) AS imp_score,
       result IS NULL AND nr > 0 AS imputed
FROM j
