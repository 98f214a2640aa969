-- Last-arrived run per full run key, NaN results as NULL.
SELECT lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode, run_seq,
       CASE WHEN isnan(result) THEN NULL ELSE result END AS result, info
FROM run_results
QUALIFY row_number() OVER (PARTITION BY lower(task), fold, lower(framework), "constraint", mode ORDER BY run_seq DESC) = 1
