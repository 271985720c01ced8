"""Batch jobs, grouped by subject area.

A job is a function of `(spark, data_dir)` that returns a DataFrame; `data_dir` holds the source
tables. A job that writes data also takes an `output` directory, which defaults to a new
location under `spark.checkpoint.dir`. A `.sql` file next to a job contains the equivalent
DuckDB query, and the tests compare the two results.
"""
