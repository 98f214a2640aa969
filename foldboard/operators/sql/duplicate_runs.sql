-- Runs of repeated full run keys, with the key's row count and whether an exact copy exists.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY lower(task), fold, lower(framework), "constraint", mode) AS copies,
         count(*) OVER (PARTITION BY id, task, framework, "constraint", fold, result, metric, mode, version, params,
                        app_version, utc, duration, training_duration, predict_duration, models_count, seed, info, acc,
                        auc, balacc, logloss, mae, models, models_ensemble_count, r2, rmse, tag, type) AS same
  FROM run_results
)
SELECT run_seq, lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode, copies, same >= 2 AS exact_copy
FROM r WHERE copies >= 2
