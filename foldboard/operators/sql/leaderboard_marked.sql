-- Task leaderboard over mean imputed scores, each rank marked with the number of imputed folds.
WITH c AS ({imputed_fold_counts}),
r AS (SELECT *, CASE WHEN mean_imp_score IS NOT NULL
                     THEN dense_rank() OVER (PARTITION BY type, task ORDER BY mean_imp_score DESC NULLS LAST) END::INT AS rank FROM c)
SELECT type, task, framework, rank, imputed_folds,
       CASE WHEN rank IS NULL THEN NULL WHEN imputed_folds > 0 THEN rank || ' (' || imputed_folds || ')' ELSE CAST(rank AS VARCHAR) END AS cell
FROM r
