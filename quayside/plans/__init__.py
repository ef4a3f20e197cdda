"""Named, ready-to-run queries over a data directory.

Each query takes a SparkSession and a directory of Parquet tables (see ``tables``) and returns a
DataFrame. It runs the library's jobs on those tables, writes any output to a scratch directory,
and runs any stream it starts until all available input is processed. The ``<NAME>_SQL`` constant
next to a query is the equivalent DuckDB SQL; the tests compare the two results.
"""
