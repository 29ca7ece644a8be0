"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also take an `output_dir`, which defaults to a temporary directory scoped to the
application. Each `*_sql` module holds the equivalent DuckDB SQL for its query module, used as a reference in tests.
"""
