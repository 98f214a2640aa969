-- Imputed scores normalised between constbaseline and tunedforest imputed scores per fold.
WITH i AS ({impute_by_fold}), mt AS (SELECT task, fold, framework, metric_type FROM ({prepared})),
a AS (SELECT task, fold, max(imp_score) FILTER (WHERE framework = 'constbaseline') AS zero,
             max(imp_score) FILTER (WHERE framework = 'tunedforest') AS one FROM i GROUP BY ALL),
j AS (SELECT i.*, mt.metric_type, a.zero, a.one FROM i JOIN mt USING (task, fold, framework) LEFT JOIN a USING (task, fold))
SELECT task, fold, framework, imp_score, imputed,
       CASE WHEN one <> zero THEN (CASE WHEN metric_type = 'loss' AND one < 0 AND zero >= 0 THEN -1 ELSE 1 END)
                                  * (imp_score - zero) / (one - zero) END AS norm_score
FROM j
