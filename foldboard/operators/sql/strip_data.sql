-- Binary-task fold scores beside their (task, framework) mean, with labels and positions.
WITH p AS ({prepared}), r AS (SELECT * FROM p WHERE type = 'binary' AND score IS NOT NULL),
o AS ({order_tasks_by_reference_score}), fo AS ({order_frameworks})
SELECT r.task, r.fold, r.framework, r.score AS value, avg(r.score) OVER (PARTITION BY r.task, r.framework) AS mean,
       CASE WHEN length(r.task) > 16 THEN substring(r.task, 1, 15) || '…' ELSE r.task END AS label,
       o.position AS task_position, fo.position AS framework_position
FROM r LEFT JOIN o ON o.type = r.type AND o.task = r.task LEFT JOIN fo ON fo.framework = r.framework
