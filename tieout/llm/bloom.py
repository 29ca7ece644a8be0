"""A Bloom filter of 64-bit hashes, built by Spark and probed inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_PROBES = 4
BITS_PER_HASH = 64
MAX_BITS = 2**29


def build_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a filter of at most 64 MiB. The false positive rate rises beyond several million hashes."""
    num_bits = min(1 << (max(df.count(), 1) * BITS_PER_HASH - 1).bit_length(), MAX_BITS)
    start = F.col(hash_col).bitwiseAND(num_bits - 1)
    step = F.shiftrightunsigned(hash_col, 32)
    bit_positions = F.array(
        *((start + step * probe) % num_bits for probe in range(NUM_PROBES))
    )
    nonzero_words = (
        df.select(F.explode(bit_positions).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def may_contain_column(bitset: Broadcast, hashes: Column) -> Column:
    """Apply `may_contain` as a column predicate. `hashes` must not contain nulls."""

    @F.arrow_udf("boolean")
    def probe(values: pa.Array) -> pa.Array:
        mask = np.zeros(len(values), bool)
        mask[may_contain(bitset.value, values.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return probe(hashes)


def may_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned `hashes` that may be in the filter. There are no false negatives."""
    candidate_indices = np.arange(len(hashes))
    for probe in range(NUM_PROBES):
        bit_positions = (hashes + (hashes >> 32) * probe) & (len(bitset) * 64 - 1)
        is_set = ((bitset[bit_positions >> 6] >> (bit_positions & 63)) & 1).astype(bool)
        candidate_indices = candidate_indices[is_set]
        hashes = hashes[is_set]
    return candidate_indices
