"""Split a table into contiguous shards of nearly equal byte size using global prefix sums.

Rows are globally sorted once, and each partition computes local prefix sums as it is materialized. Partition totals
convert the local sums into global offsets, and shard boundaries are spaced evenly across the total size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.rows import pack_rows, unpack_rows, text_or_empty
from tieout.scratch import materialize, inline_or_materialize
from tieout.session import get_parallelism


def stored_bytes() -> Column:
    """Return the UTF-8 byte length of the text, plus one for the trailing separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def text_group_key() -> Column:
    """Return a `group` key for `assign_shards` that co-locates identical texts and randomizes the corpus order."""
    return F.xxhash64(text_or_empty())


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add `size`, a zero-based `shard`, and each row's zero-based, gapless `slot` and `byte_offset` within its shard.

    Rows are sorted by `order`, nulls first. Ties are broken by a hash of the whole row, and duplicate rows each get
    their own slot. A row is assigned to the shard containing its midpoint byte, so a shard deviates from the average
    size by at most the largest row, and may be empty next to a row larger than that average. `size` defaults to
    `stored_bytes` and is clamped to at least 1.

    If given, `group` must be non-null. It becomes the leading sort key, and each group is assigned as a unit. Balance
    takes priority for a group larger than the average shard, which is split like ungrouped rows.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, got {num_shards}")
    rows = _with_local_sums(
        docs,
        F.lit(0) if group is None else group,
        order,
        stored_bytes() if size is None else size,
    )
    with_offsets = rows.join(
        F.broadcast(_partition_offsets(rows)), "partition"
    ).selectExpr(
        "row",
        "group",
        "size",
        "all_bytes",
        "rows_before + local.rows AS number",
        "bytes_before + local.bytes AS start",
    )
    midpoint_shard = F.expr(
        f"int((2 * CAST(start AS decimal(20)) + size) * {num_shards} div (2 * all_bytes))"
    )
    with_offsets = with_offsets.withColumn("shard", midpoint_shard)
    if group is not None:
        # Groups are contiguous, so at most num_shards - 1 of them span a shard boundary.
        boundary_groups = (
            with_offsets.groupBy("group", "all_bytes")
            .agg(
                F.min("start").alias("start"),
                F.sum("size").alias("size"),
                F.expr("min(shard) < max(shard) AS cut"),
            )
            .filter(f"cut AND size <= all_bytes / {num_shards}")
            .select("group", midpoint_shard.alias("whole"))
        )
        with_offsets = with_offsets.join(
            F.broadcast(inline_or_materialize(boundary_groups)), "group", "left"
        )
        with_offsets = with_offsets.withColumn("shard", F.coalesce("whole", "shard"))
    shard_starts = with_offsets.groupBy("shard").agg(
        F.min("number").alias("first_number"), F.min("start").alias("first_start")
    )
    position_cols = {
        "slot": F.col("number") - F.col("first_number"),
        "byte_offset": F.col("start") - F.col("first_start"),
    }
    sharded = with_offsets.join(F.broadcast(shard_starts), "shard").withColumns(
        position_cols
    )
    return unpack_rows(sharded, "size", "shard", "slot", "byte_offset")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def _with_local_sums(
    docs: DataFrame, group: Column, order: Sequence[Column | str], size: Column
) -> DataFrame:
    """Sort and materialize the rows with their `partition` id and `local` exclusive prefix sums of rows and bytes."""
    # The input partition id is the last sort key, so even identical rows can be distributed across tasks.
    sort_keys = [group, *(F.col(key) if isinstance(key, str) else key for key in order)]
    sort_keys += [F.xxhash64(F.to_json(F.struct("*"))), F.spark_partition_id()]
    key_names = ["group", *(f"key_{i}" for i in range(1, len(sort_keys)))]
    size_col = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    rows = pack_rows(
        docs, size_col, *(key.alias(name) for key, name in zip(sort_keys, key_names))
    )
    sorted_rows = rows.repartitionByRange(
        get_parallelism(docs.sparkSession), *key_names
    ).sortWithinPartitions(*key_names)
    prefix_sums_udf = F.arrow_udf(
        _exclusive_prefix_sums, "rows long, bytes long"
    ).asNondeterministic()
    local_sum_cols = F.spark_partition_id().alias("partition"), prefix_sums_udf(
        "size"
    ).alias("local")
    return materialize(sorted_rows.select("row", "group", "size", *local_sum_cols))


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    row_offset = byte_offset = 0
    for batch in batches:
        sizes = batch.to_numpy()
        prefix_sums = [
            row_offset + np.arange(len(sizes)),
            byte_offset + np.cumsum(sizes) - sizes,
        ]
        yield pa.StructArray.from_arrays(prefix_sums, ["rows", "bytes"])
        row_offset = row_offset + len(sizes)
        byte_offset = byte_offset + sizes.sum()


def _partition_offsets(rows: DataFrame) -> DataFrame:
    """Return each partition's row and byte offsets and the total bytes. The result has at most one row per task."""
    totals = rows.groupBy("partition").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    cumulative_window = Window.orderBy("partition")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "partition",
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        F.sum("bytes").over(global_window).alias("all_bytes"),
    )
