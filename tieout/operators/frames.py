"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rank_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, like `rank_top_n_per_key` but without the rank column."""
    return rank_top_n_per_key(rows, keys, order_by, n, "_position").drop("_position")


def count_of(column: Column | str) -> Column:
    """Return an aggregate expression that sums partial counts, defaulting to zero when there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_counts(
    rows: DataFrame, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Sum the `counts` columns per key, keeping their names."""
    return rows.groupBy(*keys).agg(*(count_of(name).alias(name) for name in counts))
