"""Link 64-bit fingerprints within a Hamming distance using a byte-position inverted index with count filtering.

Fingerprints that differ in at most d bits have the same byte in at least 8 - d of their 8 positions. The index keeps
a posting list of fingerprints for each (position, byte). A pair's overlap count is the number of posting lists it
shares, and only pairs with an overlap of at least 8 - d have their Hamming distance computed.

A single posting list holds 1/256 of the corpus, far too many rows to self-join, so Spark first intersects the lists.
A pair with the minimum overlap matches on k of its first k + d positions, and therefore appears in the intersection
of those k lists. Oversized intersections, such as those around a large cluster of near-duplicates, are intersected
further. Tasks then index the remaining positions within each small intersection and complete the overlap counts.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.arrays import (
    chunk_by_load,
    expand_ranges,
    label_components,
    column_to_numpy,
)
from tieout.operators.frames import union_by_name
from tieout.operators.skew import find_skewed_keys, join_lookup
from tieout.operators.tiles import Tile, map_tiles
from tieout.scratch import materialize

POSITIONS = 8

# The size above which a posting list is intersected further, and the number of byte matches a task counts per chunk.
MAX_POSTING_LIST_ROWS = 256
TALLY_ENTRIES = 1_000_000

# An intersection is keyed by `agreed`, a bitmask of its byte positions, and by the `bytes` selected by that mask.
POSTING_LIST_KEY = ["agreed", "bytes"]


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_rows: int = MAX_POSTING_LIST_ROWS,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance` bits.

    The nodes are the distinct `fingerprint` values. Each task reduces its verified pairs to one edge per fingerprint,
    so the output is linear in the row count rather than quadratic in cluster size. No intersection has more than
    max(`max_list_rows`, 256 ** `max_distance`) rows.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"max_distance must be from 0 to {POSITIONS - 1}, got {max_distance}"
        )
    min_overlap = POSITIONS - max_distance
    num_rows = fingerprints.count()
    depth = next(
        (k for k in range(1, min_overlap) if 2 * num_rows <= max_list_rows * 256**k),
        min_overlap,
    )
    postings = _build_postings(
        fingerprints, _masks(combinations(range(depth + max_distance), depth))
    )
    unskewed_postings = []
    while (
        depth < min_overlap
        and not (
            skewed_keys := find_skewed_keys(postings, POSTING_LIST_KEY, max_list_rows)
        ).isEmpty()
    ):
        unskewed_postings.append(
            join_lookup(postings, skewed_keys, POSTING_LIST_KEY, "anti")
        )
        postings = _build_postings(
            materialize(join_lookup(postings, skewed_keys, POSTING_LIST_KEY, "semi")),
            _extend_masks(depth, max_distance),
        )
        depth += 1
    kernel = partial(_link_kernel, max_distance)
    return map_tiles(
        [union_by_name(*unskewed_postings, postings)],
        POSTING_LIST_KEY,
        kernel,
        computed="a long, b long",
    ).distinct()


def _mask(positions: Sequence[int]) -> Column:
    mask_bytes = bytes(0xFF * (position in positions) for position in range(POSITIONS))
    return F.lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _masks(position_sets: Iterator[Sequence[int]]) -> Column:
    return F.array(*map(_mask, position_sets))


def _extend_masks(depth: int, max_distance: int) -> Column:
    """Return the masks that extend `agreed` by each position where a pair within `max_distance` could match next."""
    map_entries = []
    for shared_positions in combinations(range(depth + max_distance), depth):
        next_positions = range(shared_positions[-1] + 1, depth + max_distance + 1)
        map_entries += [
            _mask(shared_positions),
            _masks((*shared_positions, position) for position in next_positions),
        ]
    return F.create_map(*map_entries)[F.col("agreed")]


def _build_postings(df: DataFrame, masks: Column) -> DataFrame:
    postings = df.select("fingerprint", F.explode(masks).alias("agreed"))
    return postings.withColumn("bytes", F.expr("fingerprint & agreed"))


def _link_kernel(
    max_distance: int, batch: pa.RecordBatch, tiles: Sequence[Tile]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verify the pairs that pass the count filter and link each fingerprint to the smallest one in its component."""
    fingerprints = column_to_numpy(batch, "fingerprint")
    list_ids = np.repeat(
        np.arange(len(tiles)), [rows.stop - rows.start for (rows,) in tiles]
    )
    nodes = roots = np.empty(0, np.int64)
    for left, right in _count_filter(
        fingerprints,
        list_ids,
        column_to_numpy(batch, "agreed"),
        POSITIONS - max_distance,
    ):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        nodes, roots = label_components(
            np.append(nodes, fingerprints[left[is_match]]),
            np.append(roots, fingerprints[right[is_match]]),
        )
    yield nodes[nodes != roots], roots[nodes != roots]


def _count_filter(
    fingerprints: np.ndarray, list_ids: np.ndarray, masks: np.ndarray, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same intersection that match on at least `min_overlap` byte positions."""
    num_rows = len(fingerprints)
    # Masked positions count as matches without a lookup. If they alone reach the minimum overlap, one is still
    # looked up to generate the candidate pairs.
    is_known_match = masks.view(np.uint8).reshape(num_rows, POSITIONS) > 0
    is_known_match &= is_known_match.cumsum(axis=1) < min_overlap
    known_overlap = is_known_match.sum(axis=1)

    row_ids, positions = np.nonzero(~is_known_match)
    terms = (list_ids[row_ids] * POSITIONS + positions) * 256 + fingerprints.view(
        np.uint8
    )[row_ids * POSITIONS + positions]
    sort_order = np.argsort(terms, kind="stable")
    starts = np.argsort(sort_order) + 1
    stops = np.searchsorted(terms[sort_order], terms, "right")

    for chunk in chunk_by_load(
        np.bincount(row_ids, stops - starts, num_rows).astype(np.int64), TALLY_ENTRIES
    ):
        term_slice = slice(*np.searchsorted(row_ids, [chunk.start, chunk.stop]))
        term_indices, posting_indices = expand_ranges(
            starts[term_slice], stops[term_slice]
        )
        pair_keys, overlap = np.unique(
            row_ids[term_slice][term_indices] * num_rows
            + row_ids[sort_order[posting_indices]],
            return_counts=True,
        )
        yield np.divmod(
            pair_keys[overlap + known_overlap[pair_keys // num_rows] >= min_overlap],
            num_rows,
        )
