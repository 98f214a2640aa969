-- Latest failure per full run key, failure count, later recovery and error class.
WITH r AS (
  SELECT lower(task) AS task, fold, lower(framework) AS framework, "constraint", mode, run_seq, info,
         CASE WHEN isnan(result) THEN NULL ELSE result END AS result FROM run_results
), f AS (
  SELECT task, fold, framework, "constraint", mode,
         arg_max({'s': run_seq, 'i': info, 'r': result}, run_seq) FILTER (WHERE info IS NOT NULL) AS f,
         count(*) FILTER (WHERE info IS NOT NULL) AS failures,
         max(run_seq) FILTER (WHERE info IS NULL) AS last_ok
  FROM r GROUP BY ALL
)
SELECT task, fold, framework, "constraint", mode, f.s AS run_seq, f.i AS info, f.r AS result, failures,
       coalesce(last_ok > f.s, false) AS recovered,
       split_part(string_split(f.i, chr(10))[-1], ':', 1) AS error_class
FROM f WHERE failures > 0
