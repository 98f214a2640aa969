-- Row count of every raw value of the choice dimensions.
SELECT dimension, value, count(*) AS rows FROM (
  SELECT 'framework' AS dimension, framework AS value FROM run_results
  UNION ALL SELECT 'constraint', "constraint" FROM run_results
  UNION ALL SELECT 'mode', mode FROM run_results
  UNION ALL SELECT 'task', task FROM run_results
  UNION ALL SELECT 'fold', CAST(fold AS VARCHAR) FROM run_results
  UNION ALL SELECT 'metric', metric FROM run_results
) WHERE value IS NOT NULL GROUP BY ALL
