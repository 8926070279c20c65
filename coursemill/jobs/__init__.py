"""Built-in jobs. Each takes a SparkSession and a site's data directory and returns a DataFrame.

Jobs that write output also accept `output_dir`. It defaults to a temporary directory under
`spark.checkpoint.dir` that lasts until the application exits. A `.sql` file next to a job holds
the equivalent DuckDB query, which the tests use to verify the job's output.
"""
