-- Mean and sample deviation of the score per (type, task, framework).
SELECT type, task, framework, avg(score) AS mean_score, stddev_samp(score) AS std_score FROM ({prepared}) GROUP BY ALL
