-- Display label, sort key and position of each prepared framework.
WITH f AS (SELECT DISTINCT framework FROM ({prepared})),
d AS (SELECT lower(framework) AS lname, label, sort_key,
             row_number() OVER (PARTITION BY lower(framework) ORDER BY sort_key ASC NULLS LAST, framework) AS rn
      FROM framework_defs),
j AS (SELECT f.framework, coalesce(d.label, f.framework) AS label, d.sort_key FROM f LEFT JOIN d ON f.framework = d.lname AND d.rn = 1)
SELECT framework, label, sort_key, row_number() OVER (ORDER BY sort_key ASC NULLS LAST, framework)::INT AS position FROM j
