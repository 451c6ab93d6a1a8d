"""Query entry points. Each takes `(spark, data_dir)`, reads its tables from that directory and returns a DataFrame.

Queries that write topics or tables use a new directory under `spark.checkpoint.dir` and return the written data.
To set the output path or other parameters, call the underlying function directly.
"""
