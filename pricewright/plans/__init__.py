"""Job entry points. Each public function takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables and is read-only. Jobs that write also take `output_dir`;
rerunning with the same directory resumes or updates the existing output. If it is omitted, the job
starts from scratch in a new directory under `spark.checkpoint.dir`.

The `*_sql` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
