-- Distinct folds done and failed, and the latest finishing time, per task, framework, budget and platform.
SELECT lower(task) AS task, lower(framework) AS framework, "constraint", mode,
       count(DISTINCT fold) FILTER (WHERE result IS NOT NULL AND NOT isnan(result)) AS folds_done,
       count(DISTINCT fold) FILTER (WHERE info IS NOT NULL) AS folds_failed, max(utc) AS last_utc
FROM run_results GROUP BY ALL
