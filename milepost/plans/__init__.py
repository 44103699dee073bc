"""Batch jobs. Each takes a SparkSession and the data lake directory, and returns a DataFrame.

Jobs that write output take a ``catalog_dir`` or an ``output_dir``. If it is omitted, they write to
a new directory under ``spark.checkpoint.dir``, which makes the call a dry run.
"""
