-- Position of each (type, task) by the task's dataset size ascending, NULLs last.
WITH j AS ({task_facts})
SELECT type, task, nrows, nfeatures, row_number() OVER (ORDER BY nrows ASC NULLS LAST, type ASC NULLS FIRST, task)::INT AS position FROM j
