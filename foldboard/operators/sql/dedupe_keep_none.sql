-- Runs whose full run key occurs exactly once.
SELECT run_seq, lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode
FROM run_results
QUALIFY count(*) OVER (PARTITION BY lower(task), fold, lower(framework), "constraint", mode) = 1
