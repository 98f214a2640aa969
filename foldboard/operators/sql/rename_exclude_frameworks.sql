-- Each kept run with its original and renamed framework.
WITH r AS (
  SELECT r.run_seq, r.framework AS raw_framework, coalesce(d.rename_to, r.framework) AS framework
  FROM run_results r LEFT JOIN framework_defs d ON r.framework = d.framework AND d.rename_to IS NOT NULL
)
SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM framework_defs e WHERE e.excluded AND e.framework = r.framework)
