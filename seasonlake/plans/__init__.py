"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder is treated as read-only; see :class:`seasonlake.sources.tables.DataFolder`. Queries that
run a job direct its output to a scratch folder and return what it wrote, giving an end-to-end dry
run. Most modules have a companion ``*_sql`` module with an independent DuckDB SQL reference
implementation; the tests compare the two.
"""
