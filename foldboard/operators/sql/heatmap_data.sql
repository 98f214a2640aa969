-- Regression task means with 2% and 98% interpolated quantile limits.
WITH s AS (SELECT task, framework, avg(score) AS mean FROM ({prepared}) WHERE type = 'regression' GROUP BY ALL),
c AS (SELECT * FROM s WHERE mean IS NOT NULL),
q AS (SELECT quantile_cont(mean, 0.02) AS vmin, quantile_cont(mean, 0.98) AS vmax FROM c)
SELECT c.task, c.framework, c.mean, q.vmin, q.vmax FROM c, q
