-- Attempts, failures and result-less attempts per framework and budget.
SELECT lower(framework) AS framework, "constraint", count(*) AS runs, count(*) FILTER (WHERE info IS NOT NULL) AS failed,
       count(*) FILTER (WHERE result IS NULL OR isnan(result)) AS no_result,
       count(*) FILTER (WHERE info IS NOT NULL) / count(*) AS failure_rate
FROM run_results GROUP BY ALL
