"""Run a vectorised kernel on bounded tiles of co-partitioned rows.

A tile holds the rows of several inputs that share a key, as in a cogroup. Unlike `applyInArrow`, a kernel here
receives many tiles per Arrow batch, which matters when most tiles are accounts with a dozen rows. Callers
bound tile sizes with `salt_skewed_keys` or `assign_sorted_ranges`, and kernels emit only the pairs they select.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from tieout.arrays import column_to_numpy
from tieout.operators.frames import union_by_name
from tieout.session import get_parallelism

MAX_OUTPUT_ROWS = 10_000

Tile = Sequence[slice]
Kernel = Callable[[pa.RecordBatch, Sequence[Tile]], Iterable[Sequence[np.ndarray]]]


def map_tiles(
    inputs: Sequence[DataFrame],
    keys: Sequence[str],
    kernel: Kernel,
    *,
    order: Sequence[str] = (),
    copied: Sequence[Mapping[str, str]] = (),
    computed: str,
    tasks: int | None = None,
) -> DataFrame:
    """Group `inputs` into tiles by `keys`, which must be non-null, and apply `kernel` to them.

    The kernel receives a batch and its tiles. Each tile has one batch slice per input, sorted by `order`. It yields
    tuples of equal-length arrays: first one array of row indices per entry of `copied`, which maps output names to
    the input columns to copy from those rows (-1 produces nulls), then the values of the `computed` schema.
    Tiles are distributed across `tasks` partitions, defaulting to the session's parallelism.
    """
    keys, num_inputs = list(keys), len(inputs)
    combined = union_by_name(
        *(
            df.withColumn("_role", F.lit(input_idx))
            for input_idx, df in enumerate(inputs)
        )
    )
    # Replace null arrays with empty ones, because Arrow takes quadratic time to write consecutive null lists.
    array_cols = [
        field.name for field in combined.schema if isinstance(field.dataType, ArrayType)
    ]
    combined = combined.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_cols}
    )
    computed_fields = StructType.fromDDL(computed).fields
    computed_types = [to_arrow_type(field.dataType) for field in computed_fields]
    copied_cols = [
        (mapping_idx, name, source)
        for mapping_idx, mapping in enumerate(copied)
        for name, source in mapping.items()
    ]
    schema = StructType(
        [
            StructField(name, combined.schema[source].dataType)
            for _, name, source in copied_cols
        ]
        + computed_fields
    )
    output_names = schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _align_batches_to_tiles(batches, keys, num_inputs):
            for arrays in _rebatch_results(kernel(batch, tiles)):
                row_indices = [
                    pa.array(indices, mask=indices < 0)
                    for indices in arrays[: len(copied)]
                ]
                columns = [
                    batch.column(source).take(row_indices[mapping_idx])
                    for mapping_idx, _, source in copied_cols
                ]
                columns += [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(arrays[len(copied) :], computed_types)
                ]
                yield pa.RecordBatch.from_arrays(columns, output_names)

    partitioned = _partition_by_tile(
        combined, keys, tasks or get_parallelism(combined.sparkSession)
    )
    return partitioned.sortWithinPartitions(*keys, "_role", *order).mapInArrow(
        process_partition, schema
    )


def identity_mapping(*columns: str) -> dict[str, str]:
    """Return a `copied` entry for `map_tiles` that copies the columns without renaming them."""
    return {column: column for column in columns}


def _partition_by_tile(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by tile. If the last key numbers a group's tiles, assign them round-robin to avoid hash collisions."""
    *group_keys, tile_key = keys
    if not group_keys or not isinstance(df.schema[tile_key].dataType, IntegralType):
        return df.repartition(num_partitions, *keys)
    return df.repartitionById(
        num_partitions,
        F.expr(
            f"int(pmod(hash({', '.join(group_keys)}) + {tile_key} % {num_partitions}L, {num_partitions}))"
        ),
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], num_inputs: int
) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Align sorted batches to tile boundaries by carrying each batch's last tile over to the next batch."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        *complete_tiles, last_tile = _split_into_tiles(batch, keys, num_inputs)
        if complete_tiles:
            yield batch.slice(0, last_tile[0].start), complete_tiles
        carryover = batch.slice(last_tile[0].start)
    if carryover is not None:
        yield carryover, _split_into_tiles(carryover, keys, num_inputs)


def _split_into_tiles(
    batch: pa.RecordBatch, keys: Sequence[str], num_inputs: int
) -> list[Tile]:
    key_changed = np.zeros(batch.num_rows, bool)
    for key in keys:
        column = batch.column(key)
        key_changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    slice_ids = np.cumsum(key_changed) * num_inputs + column_to_numpy(batch, "_role")
    offsets = np.searchsorted(
        slice_ids, np.arange((key_changed.sum() + 1) * num_inputs + 1)
    ).tolist()
    slices = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
    return [
        slices[first : first + num_inputs]
        for first in range(0, len(slices), num_inputs)
    ]


def _rebatch_results(
    results: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small kernel results and split large ones into batches of at most `MAX_OUTPUT_ROWS` rows."""
    pending, num_rows = [], 0

    def build_batches() -> Iterator[list[np.ndarray]]:
        columns = [np.concatenate(column) for column in zip(*pending)]
        return (
            [column[start : start + MAX_OUTPUT_ROWS] for column in columns]
            for start in range(0, num_rows, MAX_OUTPUT_ROWS)
        )

    for result in results:
        if len(result[0]):
            pending.append(result)
            num_rows += len(result[0])
        if num_rows >= MAX_OUTPUT_ROWS:
            yield from build_batches()
            pending, num_rows = [], 0
    if pending:
        yield from build_batches()
