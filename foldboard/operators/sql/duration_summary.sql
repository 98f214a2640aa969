-- Training and prediction time per framework and budget over successful runs.
SELECT lower(framework) AS framework, "constraint", count(*) AS runs, avg(training_duration) AS mean_training,
       min(training_duration) AS min_training, max(training_duration) AS max_training,
       quantile_cont(training_duration, 0.5) AS median_training,
       avg(CASE WHEN isnan(predict_duration) THEN NULL ELSE predict_duration END) AS mean_predict,
       sum(CASE WHEN isnan(duration) THEN NULL ELSE duration END) / 3600 AS total_hours
FROM run_results WHERE info IS NULL AND training_duration IS NOT NULL AND NOT isnan(training_duration) GROUP BY ALL
