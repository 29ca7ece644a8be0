"""Helpers for building document keys and packing rows into structs to avoid column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields are nullable to match Parquet reads. A nullability mismatch in a join would add a cast and an extra shuffle.
DOC_KEY_TYPE = "struct<doc_id long, text_hash long>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key() -> Column:
    """Build the `doc_key` join key from the id and a text hash, so joins work even with null or duplicate ids."""
    return (
        F.struct("doc_id", F.xxhash64(text_or_empty()))
        .cast(DOC_KEY_TYPE)
        .alias("doc_key")
    )


def pack_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a single `row` struct and select `extra_cols` alongside it."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_rows` and append `result_cols`, replacing any original columns with the same names."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *result_cols
    )
