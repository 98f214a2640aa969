-- Scores rescaled between the task means of constbaseline (0) and tunedforest (1).
WITH p AS ({prepared}),
a AS (SELECT task, avg(score) FILTER (WHERE framework = 'constbaseline') AS zero,
             avg(score) FILTER (WHERE framework = 'tunedforest') AS one
      FROM p WHERE framework IN ('constbaseline', 'tunedforest') GROUP BY ALL),
j AS (SELECT p.task, p.fold, p.framework, p.score, p.metric_type, a.zero, a.one FROM p LEFT JOIN a USING (task))
SELECT task, fold, framework, score, zero, one,
       CASE WHEN one <> zero THEN (CASE WHEN metric_type = 'loss' AND one < 0 AND zero >= 0 THEN -1 ELSE 1 END)
                                  * (score - zero) / (one - zero) END AS norm_score
FROM j
