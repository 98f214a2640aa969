-- Average task rank, ranked tasks and first places per (type, framework).
WITH s AS (SELECT type, task, framework, avg(score) AS m FROM ({prepared}) GROUP BY ALL),
r AS (SELECT type, framework, dense_rank() OVER (PARTITION BY type, task ORDER BY m DESC) AS rank FROM s WHERE m IS NOT NULL)
SELECT type, framework, count(*) AS tasks, avg(rank) AS mean_rank, count(*) FILTER (WHERE rank = 1) AS first_places
FROM r GROUP BY ALL
