-- Exported cells in long form: %.6g summary means and dense task ranks, empty text for NULL.
WITH m AS (SELECT coalesce(type, '') AS type, task, framework, avg(score) AS mean FROM ({prepared}) GROUP BY ALL),
r AS (SELECT *, CASE WHEN mean IS NOT NULL THEN dense_rank() OVER (PARTITION BY type, task ORDER BY mean DESC NULLS LAST) END AS rank FROM m)
SELECT 'summary' AS sheet, type, task, framework, coalesce(printf('%.6g', mean), '') AS cell FROM r
UNION ALL
SELECT 'leaderboard', type, task, framework, coalesce(CAST(rank AS VARCHAR), '') FROM r
