"""Predefined queries over a data folder. Each takes `(spark, folder)` and returns a DataFrame.

Queries never modify the data folder. A query that runs a job uses a scratch warehouse under
`spark.checkpoint.dir` and returns the output read back from it. Keyword arguments default to the
dates of the March 2025 export.

The `<NAME>_SQL` constant after a query is its reference implementation in DuckDB SQL, over views
named after the datasets. The tests compare the two results.
"""
