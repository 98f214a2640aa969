-- Mean of non-null scores per (type, task, fold, framework) over every selected run, repeats kept.
WITH sel AS (
  SELECT r.run_seq, r.id, lower(r.task) AS task, r.fold, coalesce(d.rename_to, r.framework) AS fw,
         CASE WHEN isnan(r.result) THEN NULL ELSE r.result END AS result,
         CASE WHEN isnan(r.auc) THEN NULL ELSE r.auc END AS auc,
         CASE WHEN isnan(r.acc) THEN NULL ELSE r.acc END AS acc,
         CASE WHEN isnan(r.r2) THEN NULL ELSE r.r2 END AS r2
  FROM run_results r LEFT JOIN framework_defs d ON r.framework = d.framework AND d.rename_to IS NOT NULL
  WHERE r."constraint" = '1h8c' AND r.mode = 'aws'
), kept AS (
  SELECT s.*, lower(s.fw) AS framework FROM sel s
  WHERE NOT EXISTS (SELECT 1 FROM framework_defs e WHERE e.excluded AND e.framework = s.fw)
), types AS (SELECT DISTINCT task, type FROM ({prepared}))
SELECT t.type, k.task, k.fold, k.framework, avg(s) AS value, count(s) AS runs FROM (
  SELECT *, CASE WHEN result IS NOT NULL AND (coalesce(result = auc, false) OR coalesce(result = acc, false)
                                              OR coalesce(result = r2, false)) THEN result ELSE -result END AS s
  FROM kept) k LEFT JOIN types t ON k.task = t.task
WHERE s IS NOT NULL GROUP BY ALL
