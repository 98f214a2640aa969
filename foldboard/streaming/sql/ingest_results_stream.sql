-- Final current-results table: latest run and runs seen per full run key.
SELECT lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode,
       arg_max({'v': run_seq}, run_seq).v AS run_seq, arg_max({'v': id}, run_seq).v AS id,
       arg_max({'v': CASE WHEN isnan(result) THEN NULL ELSE result END}, run_seq).v AS result, arg_max({'v': metric}, run_seq).v AS metric,
       arg_max({'v': info}, run_seq).v AS info, arg_max({'v': utc}, run_seq).v AS utc, count(*) AS runs_seen
FROM run_results WHERE task IS NOT NULL AND framework IS NOT NULL AND fold IS NOT NULL GROUP BY ALL
