-- Position of each (type, task) by glideml's mean score ascending, NULLs last.
WITH p AS ({prepared}), pairs AS (SELECT DISTINCT type, task FROM p),
ref AS (SELECT type, task, avg(score) AS ref_score FROM p WHERE framework = 'glideml' GROUP BY ALL),
j AS (SELECT pairs.type, pairs.task, ref.ref_score FROM pairs LEFT JOIN ref ON pairs.type IS NOT DISTINCT FROM ref.type AND pairs.task = ref.task)
SELECT type, task, ref_score, row_number() OVER (ORDER BY ref_score ASC NULLS LAST, type ASC NULLS FIRST, task)::INT AS position FROM j
