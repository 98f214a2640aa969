-- Distinct (type, task) of prepared results with the facts of the task id of the task's latest run.
WITH sel AS (
  SELECT r.run_seq, r.id, lower(r.task) AS task, coalesce(d.rename_to, r.framework) AS fw
  FROM run_results r LEFT JOIN framework_defs d ON r.framework = d.framework AND d.rename_to IS NOT NULL
  WHERE r."constraint" = '1h8c' AND r.mode = 'aws'
), kept AS (SELECT s.* FROM sel s WHERE NOT EXISTS (SELECT 1 FROM framework_defs e WHERE e.excluded AND e.framework = s.fw)),
ids AS (
  SELECT task, arg_max(tid, run_seq) AS task_id FROM (
    SELECT task, run_seq,
           TRY_CAST(CASE WHEN starts_with(id, 'bench.example') THEN split_part(id, '/', 3) ELSE id END AS BIGINT) AS tid
    FROM kept) WHERE tid IS NOT NULL GROUP BY task
), meta AS ({metadata})
SELECT p.type, p.task, m.nrows, m.nfeatures, m.name
FROM (SELECT DISTINCT type, task FROM ({prepared})) p LEFT JOIN ids USING (task) LEFT JOIN meta m ON ids.task_id = m.task_id
