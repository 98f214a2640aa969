-- Curated table after merging all runs: latest values, first run, versions and failed versions per key.
SELECT lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode,
       max(run_seq) AS run_seq, min(run_seq) AS first_run_seq, count(DISTINCT run_seq) AS versions,
       count(DISTINCT run_seq) FILTER (WHERE info IS NOT NULL) AS failed_versions,
       arg_max({'v': id}, run_seq).v AS id, arg_max({'v': CASE WHEN isnan(result) THEN NULL ELSE result END}, run_seq).v AS result,
       arg_max({'v': metric}, run_seq).v AS metric, arg_max({'v': info}, run_seq).v AS info, arg_max({'v': utc}, run_seq).v AS utc
FROM run_results WHERE task IS NOT NULL AND framework IS NOT NULL AND fold IS NOT NULL GROUP BY ALL
