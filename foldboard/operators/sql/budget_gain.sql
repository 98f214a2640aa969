-- Mean score change per (task, framework) from 1h8c to 4h8c on aws.
WITH sel AS (
  SELECT r."constraint", r.run_seq, lower(r.task) AS task, r.fold, coalesce(d.rename_to, r.framework) AS fw,
         CASE WHEN isnan(r.result) THEN NULL ELSE r.result END AS result,
         CASE WHEN isnan(r.auc) THEN NULL ELSE r.auc END AS auc,
         CASE WHEN isnan(r.acc) THEN NULL ELSE r.acc END AS acc,
         CASE WHEN isnan(r.r2) THEN NULL ELSE r.r2 END AS r2
  FROM run_results r LEFT JOIN framework_defs d ON r.framework = d.framework AND d.rename_to IS NOT NULL
  WHERE r."constraint" IN ('1h8c', '4h8c') AND r.mode = 'aws'
), kept AS (
  SELECT s.*, lower(s.fw) AS framework FROM sel s WHERE NOT EXISTS (SELECT 1 FROM framework_defs e WHERE e.excluded AND e.framework = s.fw)
), latest AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY "constraint", task, fold, framework ORDER BY run_seq DESC) = 1
), m AS (
  SELECT task, framework,
         avg(CASE WHEN "constraint" = '1h8c' THEN s END) AS score_1h, avg(CASE WHEN "constraint" = '4h8c' THEN s END) AS score_4h
  FROM (SELECT *, CASE WHEN result IS NOT NULL AND (coalesce(result = auc, false) OR coalesce(result = acc, false)
                                                   OR coalesce(result = r2, false)) THEN result ELSE -result END AS s FROM latest)
  GROUP BY ALL
)
SELECT task, framework, score_1h, score_4h, score_4h - score_1h AS gain FROM m WHERE score_1h IS NOT NULL AND score_4h IS NOT NULL
