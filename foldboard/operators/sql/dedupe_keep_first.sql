-- Earliest-arrived run_seq per full run key.
SELECT lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode, min(run_seq) AS run_seq
FROM run_results GROUP BY ALL
