-- Folds more than 3 sample deviations from their (type, task, framework) mean.
WITH fm AS ({fold_matrix}),
s AS (SELECT *, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd FROM fm WINDOW w AS (PARTITION BY type, task, framework))
SELECT type, task, framework, fold, value, abs(value - m) / sd AS z FROM s WHERE sd IS NOT NULL AND sd <> 0 AND abs(value - m) / sd > 3
