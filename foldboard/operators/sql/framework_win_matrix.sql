-- Folds won, lost and tied per ordered framework pair on shared (task, fold) keys.
WITH s AS (SELECT task, fold, framework, score FROM ({prepared}) WHERE score IS NOT NULL)
SELECT a.framework, b.framework AS opponent, count(*) FILTER (WHERE a.score > b.score) AS wins,
       count(*) FILTER (WHERE a.score < b.score) AS losses, count(*) FILTER (WHERE a.score = b.score) AS ties
FROM s a JOIN s b ON a.task = b.task AND a.fold = b.fold AND a.framework <> b.framework GROUP BY ALL
