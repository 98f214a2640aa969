-- Failures per framework and error class with the latest message.
WITH f AS (SELECT lower(framework) AS framework, split_part(string_split(info, chr(10))[-1], ':', 1) AS error_class,
                  lower(task) AS task, run_seq, info FROM run_results WHERE info IS NOT NULL)
SELECT framework, error_class, count(*) AS failures, count(DISTINCT task) AS tasks, max(run_seq) AS latest_run_seq,
       arg_max(info, run_seq) AS example
FROM f GROUP BY ALL
