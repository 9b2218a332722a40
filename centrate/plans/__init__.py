"""Predefined Spark jobs.

Each job takes a SparkSession and the directory of the fleet's tables and returns a DataFrame. Jobs that also write
output accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB reference queries for the matching job module, and the tests compare their results.
"""
