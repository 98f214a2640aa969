-- Runs and failures per framework and hour, late runs (more than a day behind) dropped.
WITH s AS (SELECT *, max(utc) OVER (ORDER BY run_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM run_results)
SELECT lower(framework) AS framework, date_trunc('hour', utc) AS window_start, count(*) AS runs,
       count(*) FILTER (WHERE info IS NOT NULL) AS failures
FROM s WHERE utc IS NOT NULL AND NOT coalesce(utc < seen - INTERVAL 24 HOURS, false) GROUP BY ALL
