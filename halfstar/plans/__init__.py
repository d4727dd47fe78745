"""Batch jobs. Each takes a Spark session and a data directory and returns its result as a DataFrame.

Jobs that write tables accept ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Jobs that use the development split accept ``split_dir``, the output of
``development_split``; if it is omitted, they recompute the same split.

The ``*_sql`` modules provide DuckDB reference queries for the jobs, for testing and documentation.
"""
