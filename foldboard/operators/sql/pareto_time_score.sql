-- Frameworks per task not beaten on both mean score and mean training time.
WITH p AS (SELECT x.*, r.training_duration FROM ({prepared}) x LEFT JOIN run_results r USING (run_seq)),
m AS (SELECT type, task, framework, avg(score) AS mean_score,
             avg(CASE WHEN isnan(training_duration) THEN NULL ELSE training_duration END) AS mean_training
      FROM p WHERE score IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM m WHERE mean_score IS NOT NULL AND mean_training IS NOT NULL)
SELECT * FROM c a WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.type IS NOT DISTINCT FROM a.type AND b.task = a.task AND b.framework <> a.framework
    AND b.mean_score >= a.mean_score AND b.mean_training <= a.mean_training
    AND (b.mean_score > a.mean_score OR b.mean_training < a.mean_training))
