-- Scores rescaled with zero fixed at 0 and one the tunedforest score on the same task and fold.
WITH p AS ({prepared}),
a AS (SELECT task, fold, max(score) AS one FROM p WHERE framework = 'tunedforest' GROUP BY ALL),
j AS (SELECT p.task, p.fold, p.framework, p.score, p.metric_type, a.one FROM p LEFT JOIN a USING (task, fold))
SELECT task, fold, framework, score, one,
       CASE WHEN one <> 0 THEN (CASE WHEN metric_type = 'loss' AND one < 0 THEN -1 ELSE 1 END) * score / one END AS norm_score
FROM j
