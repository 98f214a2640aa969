-- Mean, min and max over tasks of per-task mean normalised scores per (type, framework).
WITH n AS ({normalize_by_aggregate}), t AS (SELECT DISTINCT task, type FROM ({prepared})),
pt AS (SELECT t.type, n.task, n.framework, avg(norm_score) AS m FROM n LEFT JOIN t USING (task) GROUP BY ALL)
SELECT type, framework, count(m) AS tasks, avg(m) AS mean_norm_score, min(m) AS min_norm_score, max(m) AS max_norm_score
FROM pt GROUP BY ALL
