-- Runs whose value-inferred direction disagrees with the metric name.
WITH r AS (
  SELECT run_seq, metric, result,
         CASE WHEN coalesce(result = CASE WHEN isnan(auc) THEN NULL ELSE auc END, false)
                OR coalesce(result = CASE WHEN isnan(acc) THEN NULL ELSE acc END, false)
                OR coalesce(result = CASE WHEN isnan(r2) THEN NULL ELSE r2 END, false) THEN 'fit' ELSE 'loss' END AS by_value,
         CASE WHEN metric IN ('auc', 'acc', 'r2') THEN 'fit' ELSE 'loss' END AS by_name
  FROM run_results WHERE result IS NOT NULL AND NOT isnan(result)
)
SELECT * FROM r WHERE by_value <> by_name
