-- Chart labels: names over 16 code points keep 15 and an ellipsis.
SELECT task, CASE WHEN length(task) > 16 THEN substring(task, 1, 15) || '…' ELSE task END AS label
FROM (SELECT DISTINCT task FROM ({prepared}))
