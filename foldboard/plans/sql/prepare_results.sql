-- Prepared fold results of budget '1h8c' on platform 'aws': renamed, excluded,
-- lower-cased, last arrival per (task, fold, framework), completed with
-- 'missing' placeholders over tasks x folds 0-9 x frameworks, typed and scored.
WITH sel AS (
  SELECT r.run_seq, r.id, lower(r.task) AS task, r.fold,
         coalesce(d.rename_to, r.framework) AS fw,
         CASE WHEN isnan(r.result) THEN NULL ELSE r.result END AS result,
         r.metric, r.info,
         CASE WHEN isnan(r.auc) THEN NULL ELSE r.auc END AS auc,
         CASE WHEN isnan(r.acc) THEN NULL ELSE r.acc END AS acc,
         CASE WHEN isnan(r.r2) THEN NULL ELSE r.r2 END AS r2
  FROM run_results r LEFT JOIN framework_defs d ON r.framework = d.framework AND d.rename_to IS NOT NULL
  WHERE r."constraint" = '1h8c' AND r.mode = 'aws'
), kept AS (
  SELECT s.* EXCLUDE (fw), lower(s.fw) AS framework FROM sel s
  WHERE NOT EXISTS (SELECT 1 FROM framework_defs e WHERE e.excluded AND e.framework = s.fw)
), latest AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY task, fold, framework ORDER BY run_seq DESC) = 1
), grid AS (
  SELECT t.task, f.fold::INT AS fold, w.framework
  FROM (SELECT DISTINCT task FROM kept) t, (SELECT DISTINCT framework FROM kept) w, range(10) f(fold)
), completed AS (
  SELECT task, fold, framework, run_seq, id, result, metric, info, auc, acc, r2 FROM latest
  UNION ALL
  SELECT g.task, g.fold, g.framework, NULL, NULL, NULL, NULL, 'missing', NULL, NULL, NULL
  FROM grid g ANTI JOIN latest l ON g.task = l.task AND g.fold = l.fold AND g.framework = l.framework
), ids AS (
  SELECT task, arg_max(tid, run_seq) AS task_id FROM (
    SELECT task, run_seq,
           TRY_CAST(CASE WHEN starts_with(id, 'bench.example') THEN split_part(id, '/', 3) ELSE id END AS BIGINT) AS tid
    FROM kept) WHERE tid IS NOT NULL GROUP BY task
), types AS (
  SELECT i.task,
         CASE WHEN n = 0 THEN 'regression' WHEN n = 2 THEN 'binary' WHEN n > 2 THEN 'multiclass' ELSE 'unknown' END AS type
  FROM ids i JOIN (
    SELECT task_id, TRY_CAST(trunc(CASE WHEN isnan(qualities['NumberOfClasses']) THEN NULL
                                        ELSE qualities['NumberOfClasses'] END) AS BIGINT) AS n
    FROM task_qualities) q ON i.task_id = q.task_id
)
SELECT c.task, c.fold, c.framework, c.run_seq, c.id, c.result, c.metric, c.info, t.type,
       CASE WHEN c.result IS NOT NULL AND (coalesce(c.result = c.auc, false) OR coalesce(c.result = c.acc, false)
                                           OR coalesce(c.result = c.r2, false)) THEN 'fit' ELSE 'loss' END AS metric_type,
       CASE WHEN c.result IS NOT NULL AND (coalesce(c.result = c.auc, false) OR coalesce(c.result = c.acc, false)
                                           OR coalesce(c.result = c.r2, false)) THEN c.result ELSE -c.result END AS score
FROM completed c LEFT JOIN types t ON c.task = t.task
