-- Dense rank of mean scores per (type, task), best first.
WITH s AS (SELECT type, task, framework, avg(score) AS mean_score FROM ({prepared}) GROUP BY ALL)
SELECT type, task, framework, mean_score,
       CASE WHEN mean_score IS NOT NULL THEN dense_rank() OVER (PARTITION BY type, task ORDER BY mean_score DESC NULLS LAST) END::INT AS rank
FROM s
