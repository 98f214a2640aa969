-- Binary-task report: rounded mean and deviation, fold count, mean model count and dataset facts.
WITH p AS (SELECT x.*, r.models_count FROM ({prepared}) x LEFT JOIN run_results r USING (run_seq)
           WHERE x.id IS NOT NULL AND x.type = 'binary'),
sel AS (
  SELECT r.run_seq, r.id, lower(r.task) AS task, coalesce(d.rename_to, r.framework) AS fw
  FROM run_results r LEFT JOIN framework_defs d ON r.framework = d.framework AND d.rename_to IS NOT NULL
  WHERE r."constraint" = '1h8c' AND r.mode = 'aws'
), kept AS (SELECT s.* FROM sel s WHERE NOT EXISTS (SELECT 1 FROM framework_defs e WHERE e.excluded AND e.framework = s.fw)),
ids AS (
  SELECT task, arg_max(tid, run_seq) AS task_id FROM (
    SELECT task, run_seq,
           TRY_CAST(CASE WHEN starts_with(id, 'bench.example') THEN split_part(id, '/', 3) ELSE id END AS BIGINT) AS tid
    FROM kept) WHERE tid IS NOT NULL GROUP BY task
), meta AS ({metadata}),
g AS (SELECT task, framework, round_even(avg(score) * 1e5, 0) / 1e5 AS mean_score,
             round_even(stddev_samp(score) * 1e5, 0) / 1e5 AS std_deviation, count(*) AS folds,
             round_even(avg(models_count) * 10, 0) / 10 AS models_count
      FROM p GROUP BY ALL)
SELECT g.task, g.framework, g.mean_score, g.std_deviation, g.folds, g.models_count, m.nrows AS rows, m.nfeatures AS features,
       m.max_cardinality, CAST(NULL AS BIGINT) AS classes, round_even(m.class_imbalance * 10, 0) / 10 AS class_imbalance
FROM g LEFT JOIN ids USING (task) LEFT JOIN meta m ON ids.task_id = m.task_id
