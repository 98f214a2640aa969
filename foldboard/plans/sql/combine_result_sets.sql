-- Per-framework preparation (grid of the tasks each framework ran), folds 0-9 kept.
WITH p AS ({prepared_per_framework})
SELECT task, fold, framework, score, info FROM p WHERE fold BETWEEN 0 AND 9
