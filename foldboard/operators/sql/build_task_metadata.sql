-- One metadata record per task id seen in run_results that the catalog knows.
WITH ids AS (
  SELECT TRY_CAST(CASE WHEN starts_with(id, 'bench.example') THEN split_part(id, '/', 3) ELSE id END AS BIGINT) AS task_id,
         lower(task) AS task, run_seq FROM run_results
), names AS (SELECT task_id, arg_max(task, run_seq) AS task FROM ids WHERE task_id IS NOT NULL GROUP BY task_id),
q AS (
  SELECT task_id, dataset_id, name, qualities,
         CASE WHEN isnan(qualities['NumberOfInstances']) THEN NULL ELSE qualities['NumberOfInstances'] END AS n_inst,
         CASE WHEN isnan(qualities['NumberOfFeatures']) THEN NULL ELSE qualities['NumberOfFeatures'] END AS n_feat,
         CASE WHEN isnan(qualities['NumberOfClasses']) THEN NULL ELSE qualities['NumberOfClasses'] END AS n_cls,
         CASE WHEN isnan(qualities['NumberOfSymbolicFeatures']) THEN NULL ELSE qualities['NumberOfSymbolicFeatures'] END AS n_sym,
         CASE WHEN isnan(qualities['MaxNominalAttDistinctValues']) THEN NULL ELSE qualities['MaxNominalAttDistinctValues'] END AS max_nom,
         CASE WHEN isnan(qualities['MajorityClassPercentage']) THEN NULL ELSE qualities['MajorityClassPercentage'] END AS maj,
         CASE WHEN isnan(qualities['MinorityClassPercentage']) THEN NULL ELSE qualities['MinorityClassPercentage'] END AS mnr,
         map_contains(qualities, 'MaxNominalAttDistinctValues') AS has_max_nom
  FROM task_qualities
)
SELECT n.task_id, 'bench.example/t/' || n.task_id AS id, n.task, 'bench.example/d/' || q.dataset_id AS dataset, q.name,
       CASE WHEN trunc(n_cls) = 0 THEN 'regression' WHEN trunc(n_cls) = 2 THEN 'binary' WHEN trunc(n_cls) > 2 THEN 'multiclass'
            ELSE 'unknown' END AS type,
       CAST(trunc(n_inst) AS BIGINT) AS nrows, CAST(trunc(n_feat) AS BIGINT) AS nfeatures, CAST(trunc(n_cls) AS BIGINT) AS nclasses,
       CASE WHEN n_sym > 0 AND NOT has_max_nom THEN 999999
            WHEN max_nom IS NULL THEN 0
            WHEN trunc(n_cls) > 0 AND n_sym = 1 THEN 0
            ELSE CAST(trunc(max_nom) AS BIGINT) END AS max_cardinality,
       CASE WHEN mnr = 0 THEN NULL ELSE maj / mnr END AS class_imbalance
FROM names n JOIN q USING (task_id)
