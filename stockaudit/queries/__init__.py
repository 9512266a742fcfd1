"""Query entry points. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that persist tables also take ``store_dir``. Given the same directory again, they resume from
its stored state; without one, they do a trial run in a new directory under ``spark.checkpoint.dir``.
Inputs are never modified.

Each ``*_sql`` module provides DuckDB SQL reference queries for the corresponding module, which the
tests use to verify its results.
"""
