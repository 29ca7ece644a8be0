"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def column_to_numpy(
    batch: pa.RecordBatch, name: str, fill_value: float = 0
) -> np.ndarray:
    """Convert a numeric column to a NumPy array, replacing nulls with `fill_value`."""
    return batch.column(name).fill_null(fill_value).to_numpy(zero_copy_only=False)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Stack equal-length lists as the rows of a matrix. A null or empty list becomes a row of zeros."""
    non_empty = lists.value_lengths().fill_null(0).to_numpy() > 0
    values = (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(max(non_empty.sum(), 1), -1)
    )
    matrix = np.zeros((len(lists), values.shape[1]), values.dtype)
    matrix[non_empty] = values
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Rows with a zero or non-finite norm become all zeros."""
    vectors = np.asarray(vectors, np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(
        vectors,
        norms,
        out=np.zeros_like(vectors),
        where=np.isfinite(norms) & (norms > 0),
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `starts[i]:stops[i]` into parallel arrays of range indices and positions."""
    lengths = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
    )


def chunk_by_load(loads: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `loads` sum to at most `limit`. An item over the limit gets its own slice."""
    totals = np.cumsum(loads, dtype=np.int64)
    start = 0
    while start < len(totals):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] - loads[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def expand_ranges_in_chunks(
    starts: np.ndarray, stops: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `expand_ranges` in chunks of at most `limit` positions. A longer range gets its own chunk."""
    non_empty = np.flatnonzero(stops > starts)
    starts = starts[non_empty]
    stops = stops[non_empty]
    for chunk in chunk_by_load(stops - starts, limit):
        range_indices, positions = expand_ranges(starts[chunk], stops[chunk])
        yield non_empty[chunk][range_indices], positions


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges `src[i]`-`dst[i]` and, for each, the smallest node in its connected component."""
    nodes, edges = np.unique([src, dst], return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]
