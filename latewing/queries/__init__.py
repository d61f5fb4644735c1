"""Built-in queries. Each takes a SparkSession and the directory containing the Parquet tables.

A query's ``*_SQL`` constant is the equivalent DuckDB SQL. It documents the query and serves as
the reference implementation in tests; the library itself never executes it.
"""
