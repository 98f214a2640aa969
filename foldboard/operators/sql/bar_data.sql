-- Multiclass task means in chart order with labels and positions.
WITH j AS ({task_facts}),
o AS (SELECT type, task, row_number() OVER (ORDER BY nrows ASC NULLS LAST, type ASC NULLS FIRST, task)::INT AS task_position FROM j),
fo AS ({order_frameworks}),
s AS (SELECT type, task, framework, avg(score) AS mean FROM ({prepared}) WHERE type = 'multiclass' GROUP BY ALL)
SELECT s.task, s.framework, s.mean, CASE WHEN length(s.task) > 16 THEN substring(s.task, 1, 15) || '…' ELSE s.task END AS label,
       o.task_position, fo.position AS framework_position
FROM s LEFT JOIN o ON s.type = o.type AND s.task = o.task LEFT JOIN fo ON s.framework = fo.framework
WHERE s.mean IS NOT NULL
