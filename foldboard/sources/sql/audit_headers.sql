-- Header width, unknown and absent names per uploaded file.
WITH h AS (SELECT file_path, string_split(line, ',') AS header FROM result_lines WHERE line_no = 1),
allowed AS (SELECT ['id', 'task', 'framework', 'constraint', 'fold', 'result', 'metric', 'mode', 'version', 'params',
                    'app_version', 'utc', 'duration', 'training_duration', 'predict_duration', 'models_count', 'seed',
                    'info', 'acc', 'auc', 'balacc', 'logloss', 'mae', 'models', 'models_ensemble_count', 'r2', 'rmse',
                    'tag', 'type'] AS names)
SELECT file_path, len(header)::INT AS columns,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(names, x)))) AS unknown,
       list_sort(list_filter(names, lambda x: NOT list_contains(header, x))) AS absent,
       len(list_filter(header, lambda x: NOT list_contains(names, x))) = 0 AS accepted
FROM h, allowed
