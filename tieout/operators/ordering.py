"""Row numbers and running aggregates over groups of any size.

A plain window would sort a whole account in one task. Instead, large groups are split into ranges of consecutive
rows. Windows run per range, and a small table of prefix aggregates propagates each range's result to later ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.skew import find_skewed_keys, join_lookup, estimate_task_count
from tieout.scratch import materialize
from tieout.session import get_parallelism

MAX_ROWS_PER_RANGE = 25_000

# Partition boundaries are sampled, so target this fraction of the range size to make overflow rare.
_FILL_FACTOR = 0.85


def assign_sorted_ranges(
    rows: DataFrame,
    order: Sequence[Column | str],
    range_size: int,
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Sort `rows` globally and add ascending range ids as `output_col`, with at most `range_size` rows per range.

    The result is materialized so that the ids are stable across reads. A range never spans partitions, so when
    `row_count` is given, the partition count is capped so that each partition can nearly fill a range.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    if row_count is not None:
        num_partitions = min(
            estimate_task_count(rows, row_count),
            int(row_count / (range_size * _FILL_FACTOR)) + 1,
        )
    sorted_rows = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    return materialize(
        sorted_rows.withColumn(
            output_col, F.expr(f"monotonically_increasing_id() div {range_size}")
        )
    )


class OrderedGroups:
    """Skew-tolerant window operations partitioned by `group` and sorted by `order`, which must have no ties.

    Each method adds a column and can be chained. Read the result from `rows`.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        stretch_rows: int = MAX_ROWS_PER_RANGE,
    ):
        self._group = list(group)
        self._order = list(order)
        skewed_keys = find_skewed_keys(rows, group, stretch_rows)
        self._has_stretches = not skewed_keys.isEmpty()
        self._rows = join_lookup(rows, skewed_keys, group, "anti").withColumn(
            "_stretch", F.lit(-1).cast("long")
        )
        if self._has_stretches:
            skewed_rows = assign_sorted_ranges(
                join_lookup(rows, skewed_keys, group, "semi"),
                [*group, *order],
                stretch_rows,
                "_stretch",
            )
            self._rows = self._rows.unionByName(skewed_rows)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_stretch")

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add a one-based row number within each group."""
        return self.running_sum(output_col, F.lit(1))

    def running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of `value`, including the current row. `value` must not be null."""
        return self._scan(
            output_col,
            value,
            F.sum,
            lambda prefix, local: F.nvl(prefix, F.lit(0)) + local,
            last=0,
        )

    def previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` before each row."""
        sortable_value = F.when(
            value.isNotNull(), F.struct(*self._order, value.alias("value"))
        )
        return self._scan(
            output_col,
            sortable_value,
            F.max,
            lambda prefix, local: F.nvl(local, prefix)["value"],
            last=-1,
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        last: int,
    ) -> OrderedGroups:
        keys = [*self._group, "_stretch"]
        prefix_window = (
            Window.partitionBy(*self._group)
            .orderBy("_stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            self._rows.filter(F.col("_stretch") >= 0)
            .groupBy(*keys)
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(F.col("_carried")).over(prefix_window))
        )
        local_window = (
            Window.partitionBy(*keys)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, last)
        )
        self._rows = (
            self._rows.withColumn("_own", aggregate(value).over(local_window))
            .join(
                materialize(prefix_aggs) if self._has_stretches else prefix_aggs,
                keys,
                "left",
            )
            .withColumn(output_col, merge(F.col("_carried"), F.col("_own")))
            .drop("_carried", "_own")
        )
        return self
