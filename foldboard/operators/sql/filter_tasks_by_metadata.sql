-- Tasks with 0 <= max_cardinality < 100, nrows > 1000 and 1 < nfeatures < 500.
SELECT task_id, id, name FROM ({metadata}) m
WHERE max_cardinality >= 0 AND max_cardinality < 100 AND nrows > 1000 AND nfeatures > 1 AND nfeatures < 500
