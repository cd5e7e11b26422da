"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
data use a new workspace in the shared directory, so they are isolated from each other.
Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, used by the tests.
"""
