"""Named queries over a directory of Parquet tables. Each is a function of ``(spark, data_dir)``.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the
job's published output. The ``_sql`` modules hold brute-force reference implementations in DuckDB
SQL, which the tests compare against the Spark results.
"""
