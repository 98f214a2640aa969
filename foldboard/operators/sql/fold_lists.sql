-- Sorted folds with a result, failed and missing per (task, framework).
SELECT task, framework,
       list_sort(coalesce(list(DISTINCT fold) FILTER (WHERE result IS NOT NULL), [])) AS done_folds,
       list_sort(coalesce(list(DISTINCT fold) FILTER (WHERE info IS NOT NULL AND info <> 'missing'), [])) AS failed_folds,
       list_sort(coalesce(list(DISTINCT fold) FILTER (WHERE run_seq IS NULL), [])) AS missing_folds,
       count(*) FILTER (WHERE run_seq IS NOT NULL) AS runs
FROM ({prepared}) GROUP BY ALL
