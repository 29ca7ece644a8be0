"""Assign row numbers in file order without sorting the rows.

Each row has a `file`, a `split` of that file, and a `place` that increments by one within the split. Only the splits
then need sorting, to compute the row offset of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

POSITION_COLUMNS = ("file", "split", "place")
SPLIT_LINES = 2**16


def file_position_columns() -> list[Column]:
    """Return the `POSITION_COLUMNS` for a direct file scan. Materialize the rows before numbering them."""
    exprs = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return [expr.alias(name) for name, expr in zip(POSITION_COLUMNS, exprs)]


def with_line_position(df: DataFrame) -> DataFrame:
    """Derive the `POSITION_COLUMNS` from `file` and `line_no`. Rows may be unordered and `line_no` may have gaps."""
    position = (
        F.row_number()
        .over(Window.partitionBy("split", "file").orderBy("line_no"))
        .cast("long")
    )
    return df.withColumn("split", F.expr(f"line_no div {SPLIT_LINES}")).withColumn(
        "place", position
    )


def with_row_number(
    df: DataFrame, output_col: str, per: Sequence[str] = ("file",)
) -> DataFrame:
    """Add a 1-based row number as `output_col`, per file or, if `per` is empty, across all files in path order."""
    split_keys = ["file", "split"]
    split_stats = df.groupBy(*split_keys).agg(
        F.count("*").alias("rows"), F.max("place").alias("last")
    )
    offset = F.sum("rows").over(Window.partitionBy(*per).orderBy(*split_keys)) - F.col(
        "last"
    )
    offsets = materialize(split_stats.select(*split_keys, offset.alias(output_col)))
    return join_lookup(df, offsets, split_keys).withColumn(
        output_col, F.col("place") + F.col(output_col)
    )
