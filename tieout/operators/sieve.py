"""Bloom filter prefiltering, to avoid shuffling wide rows that cannot match in a join.

When the lookup keys are too many to broadcast, a join shuffles every row of the other side, including its text columns.
Here a Bloom filter of those keys is stored as a table: a key's hash selects one 64-bit cell and a few of its bits.
The table has at most `BLOOM_FILTER_CELLS` rows, so it can always be broadcast and rows are filtered map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import is_broadcastable

# At eight keys per cell, the false positive rate is about 3%.
BLOOM_FILTER_CELLS = 2**20
BITS_PER_KEY = 4


def bloom_prefilter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_cells: int = BLOOM_FILTER_CELLS,
) -> DataFrame:
    """Return all `rows` whose keys occur in `lookup`, nulls included, plus false positives. The caller must still join.

    The false positive rate grows with the number of lookup keys. Filtering is skipped if Spark can broadcast `lookup`.
    """
    if is_broadcastable(lookup):
        return rows
    return _join_bloom_filter(rows, lookup, keys, num_cells, "semi")


def bloom_anti_join(
    rows: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str],
    num_cells: int = BLOOM_FILTER_CELLS,
) -> DataFrame:
    """Anti join `rows` with `excluded`, shuffling only rows that pass the Bloom filter, since the rest cannot match."""
    if is_broadcastable(excluded):
        return rows.join(excluded, list(keys), "anti")
    possible_matches, non_matches = (
        _join_bloom_filter(rows, excluded, keys, num_cells, how)
        for how in ("semi", "anti")
    )
    return possible_matches.join(excluded, list(keys), "anti").unionByName(non_matches)


def _join_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], num_cells: int, how: str
) -> DataFrame:
    # Cast the keys to common types, because equal numbers of different types hash differently.
    key_schema = rows.select(*keys).union(lookup.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    cell = F.pmod(key_hash, F.lit(num_cells))
    bitmask = F.lit(0)
    for i in range(BITS_PER_KEY):
        bit_position = (
            F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        )
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    bloom_filter = lookup.groupBy(cell.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (cell == F.col("_cell")) & (F.col("_bits").bitwiseAND(bitmask) == bitmask),
        how,
    )
