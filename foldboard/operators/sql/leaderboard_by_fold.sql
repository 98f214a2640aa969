-- Dense rank per (type, task, fold) over fold-matrix values for every prepared key.
WITH fm AS ({fold_matrix}),
k AS (SELECT p.type, p.task, p.fold, p.framework, fm.value FROM ({prepared}) p
      LEFT JOIN fm ON p.type IS NOT DISTINCT FROM fm.type AND p.task = fm.task AND p.fold = fm.fold AND p.framework = fm.framework)
SELECT type, task, fold, framework, value,
       CASE WHEN value IS NOT NULL THEN dense_rank() OVER (PARTITION BY type, task, fold ORDER BY value DESC NULLS LAST) END::INT AS rank
FROM k
