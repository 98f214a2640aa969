-- Binary-task means per framework with the task's renumbered size position.
WITH j AS ({task_facts}),
o AS (SELECT type, task, row_number() OVER (ORDER BY nrows ASC NULLS LAST, type ASC NULLS FIRST, task) AS g FROM j),
b AS (SELECT task, row_number() OVER (ORDER BY g)::INT AS position FROM o WHERE type = 'binary'),
s AS (SELECT task, framework, avg(score) AS mean_score FROM ({prepared}) WHERE type = 'binary' GROUP BY ALL)
SELECT s.framework, b.position, s.task, s.mean_score FROM s LEFT JOIN b USING (task)
