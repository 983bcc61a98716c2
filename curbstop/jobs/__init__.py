"""Job entry points. Each takes `(spark, data_dir, settings)`, writes its reports and returns its result.

`data_dir` contains the source tables as NAME.parquet. The `sql` directory has a reference DuckDB query for each job
that can be expressed in SQL; the tests validate job output against these queries.
"""
