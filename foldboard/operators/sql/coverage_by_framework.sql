-- Tasks covered completely, partly or not at all per framework, and folds 0-9 done.
WITH d AS (SELECT task, framework, count(DISTINCT fold) FILTER (WHERE result IS NOT NULL AND fold BETWEEN 0 AND 9) AS k
           FROM ({prepared}) GROUP BY ALL)
SELECT framework, count(*) FILTER (WHERE k = 10) AS complete, count(*) FILTER (WHERE k > 0 AND k < 10) AS partial,
       count(*) FILTER (WHERE k = 0) AS empty, sum(k) AS done_folds
FROM d GROUP BY ALL
