"""Tables clustered by key, so that selective lookups skip most files, row groups and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum number of distinct lookup values per column to push down to Parquet as an IN filter.
PUSHED_VALUES = 1000

# Approximate number of ranges to push down instead when an integral column exceeds that limit.
PUSHED_RANGES = 64

# Parquet checks a page against each value of an IN list up to this size, but only against a longer list's min/max.
_SHORT_LIST = 10

# Rows per page. Parquet skips whole pages, so a lookup reads at least this many rows per key.
PAGE_ROWS = 2000


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort `rows` by `keys`, so that each file and page covers a narrow key range."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def parquet_lookup_options(keys: Sequence[str]) -> dict[str, int | bool]:
    """Return Parquet options for small pages and Bloom filters on keys with too many values to dictionary-encode."""
    bloom_options = {f"parquet.bloom.filter.enabled#{key}": True for key in keys}
    return {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
        **bloom_options,
    }


def apply_pushdown_filters(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter `df` on the values in each column of `wanted`, including nulls, using predicate pushdown.

    Above `PUSHED_VALUES` distinct values, integral columns use range filters and other columns are not filtered. The
    result may contain false positives, so the caller must still join to get the exact matches.
    """
    for name in wanted.columns:
        values = [
            value
            for (value,) in wanted.select(name)
            .distinct()
            .limit(PUSHED_VALUES + 1)
            .collect()
        ]
        if len(values) <= PUSHED_VALUES:
            column = F.col(name)
            non_null_values = [value for value in values if value is not None]
            # The full IN list is fast to evaluate per row, while the chunked lists let Parquet skip pages.
            in_filter = column.isin(non_null_values) & _build_chunked_in_filter(
                column, non_null_values
            )
            df = df.filter(in_filter | column.isNull() if None in values else in_filter)
        elif isinstance(wanted.schema[name].dataType, IntegralType):
            ranges, has_null = _compute_covering_ranges(
                wanted.select(name).toDF("value")
            )
            range_filter = _build_range_filter(F.col(name), ranges)
            df = df.filter(
                range_filter | F.col(name).isNull() if has_null else range_filter
            )
    return df


def _compute_covering_ranges(df: DataFrame) -> tuple[list[tuple[int, int]], bool]:
    """Return the min and max `value` in each of `PUSHED_RANGES` equal-width buckets, and whether any value is null."""
    bounds = F.min("value"), F.max("value")
    min_value, max_value, has_null = df.agg(
        *bounds, F.expr("bool_or(value IS NULL)")
    ).first()
    bucket = F.expr(f"value div {(max_value - min_value) // PUSHED_RANGES + 1}")
    return (
        sorted(
            (low, high)
            for _, low, high in df.dropna().groupBy(bucket).agg(*bounds).collect()
        ),
        has_null,
    )


def _build_range_filter(column: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a binary search predicate over the ascending `ranges`, so that each row needs few comparisons."""
    in_bounds = column.between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds
        & (
            _build_range_filter(column, ranges[:mid])
            | _build_range_filter(column, ranges[mid:])
        )
        if mid
        else in_bounds
    )


def _build_chunked_in_filter(column: Column, values: Sequence) -> Column:
    if len(values) <= _SHORT_LIST:
        return column.isin(values)
    return _build_chunked_in_filter(column, values[::2]) | _build_chunked_in_filter(
        column, values[1::2]
    )
