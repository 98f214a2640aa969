-- Mean score per (type, task, framework) of prepared results.
SELECT type, task, framework, avg(score) AS mean_score FROM ({prepared}) GROUP BY ALL
