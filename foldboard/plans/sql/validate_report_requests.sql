-- Reasons each stored request cannot produce a report.
WITH n AS (SELECT request_id, unnest(frameworks) AS name, generate_subscripts(frameworks, 1) AS pos FROM report_requests),
k AS (SELECT n.*, name IN (SELECT framework FROM run_results) AS known,
            pos = min(pos) OVER (PARTITION BY request_id, name) AS first_seen FROM n WHERE name IS NOT NULL),
a AS (SELECT request_id, count(DISTINCT name) AS distinct_names, count(*) FILTER (WHERE NOT known) AS unknown,
             list(name ORDER BY pos) FILTER (WHERE known AND first_seen) AS known_list FROM k GROUP BY request_id),
r AS (
  SELECT q.request_id,
         list_filter([
           CASE WHEN coalesce(a.distinct_names, 0) < 2 THEN 'too_few_frameworks' END,
           CASE WHEN coalesce(a.unknown, 0) > 0 THEN 'unknown_framework' END,
           CASE WHEN q.problem_type NOT IN ('binary', 'multiclass', 'regression') THEN 'unknown_problem_type' END,
           CASE WHEN (q.max_cardinality_max IS NOT NULL AND NOT isnan(q.max_cardinality_max) AND q.max_cardinality_min >= q.max_cardinality_max)
                  OR (q.nrows_max IS NOT NULL AND NOT isnan(q.nrows_max) AND q.nrows_min >= q.nrows_max)
                  OR (q.nfeatures_max IS NOT NULL AND NOT isnan(q.nfeatures_max) AND q.nfeatures_min >= q.nfeatures_max)
                THEN 'empty_range' END], lambda x: x IS NOT NULL) AS reasons,
         coalesce(a.known_list, []) AS known_frameworks
  FROM report_requests q LEFT JOIN a USING (request_id)
)
SELECT request_id, len(reasons) = 0 AS valid, reasons, known_frameworks FROM r
