"""A k-d tree over the letter counts of words, with vectorised level-by-level build and search within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tieout.arrays import expand_ranges

# Letters are bucketed by code point modulo `AXES`, so a to z each get their own axis. Bucket collisions and clipping
# counts at `MAX_COUNT` can only reduce the distance between words, so neither causes false negatives.
AXES = 32
MAX_COUNT = 127

# Maximum number of (query, bounding box) pairs processed per search batch.
VISITS_PER_BATCH = 32_768


def code_points(words: Sequence[str]) -> np.ndarray:
    """Return the concatenated code points of all words."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def letter_counts(words: Sequence[str]) -> np.ndarray:
    """Return a letter count matrix with one row per word and `AXES` columns."""
    word_ids = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.intp))
    counts = np.bincount(
        word_ids * AXES + code_points(words) % AXES, minlength=len(words) * AXES
    )
    return np.minimum(counts, MAX_COUNT).astype(np.int8).reshape(-1, AXES)


class LetterTree:
    """A k-d tree that splits a non-empty count matrix until each leaf contains only identical vectors.

    Each node stores the minimum bounding box of its rows. Node i has children `first_child[i]` and `first_child[i] + 1`.
    """

    def __init__(self, counts: np.ndarray):
        self._rows = np.arange(len(counts))
        starts = np.array([0])
        stops = np.array([len(counts)])
        num_nodes = 1
        levels = []
        while len(starts):
            node_ids, positions = expand_ranges(starts, stops)
            vectors = counts[self._rows[positions]]
            sizes = stops - starts
            offsets = np.cumsum(sizes) - sizes
            low = np.minimum.reduceat(vectors, offsets)
            high = np.maximum.reduceat(vectors, offsets)

            # Evaluate a split at the mean of each axis and choose the most balanced one.
            means = (
                np.add.reduceat(vectors, offsets, dtype=np.int32) // sizes[:, None]
            ).astype(np.int8)
            above_mean = vectors > means[node_ids]
            right_sizes = np.add.reduceat(above_mean, offsets, dtype=np.int32)
            split_axes = np.abs(2 * right_sizes - sizes[:, None]).argmin(axis=1)
            child_ids = (
                2 * node_ids + above_mean[np.arange(len(vectors)), split_axes[node_ids]]
            )
            self._rows[positions] = self._rows[
                positions[np.argsort(child_ids, kind="stable")]
            ]

            splits = stops - right_sizes[np.arange(len(sizes)), split_axes]
            internal = splits < stops
            levels.append(
                (
                    low,
                    high,
                    starts,
                    stops,
                    np.where(internal, num_nodes + 2 * np.cumsum(internal) - 2, -1),
                )
            )
            bounds = np.stack([starts, splits, stops], axis=1)[internal]
            starts = bounds[:, :2].ravel()
            stops = bounds[:, 1:].ravel()
            num_nodes += len(starts)
        self._low, self._high, self._starts, self._stops, self._first_child = map(
            np.concatenate, zip(*levels)
        )

    def near(
        self, queries: np.ndarray, lost: int, gained: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, start, stop), where `rows[start:stop]` are neighbours of the query.

        A neighbour lacks at most `lost` of the query's letters and has at most `gained` extra letters, so its L1
        distance is at most `lost + gained`. Nodes whose bounding box cannot contain a neighbour are pruned.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.intp))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > VISITS_PER_BATCH:
                stack += zip(np.array_split(query_ids, 2), np.array_split(nodes, 2))
                continue
            query_vectors = queries.take(query_ids, axis=0)
            in_range = _excess(query_vectors, self._high.take(nodes, axis=0)) <= lost
            in_range &= _excess(self._low.take(nodes, axis=0), query_vectors) <= gained
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            children = self._first_child[nodes]
            is_leaf = children < 0
            if is_leaf.any():
                yield query_ids[is_leaf], self._starts[nodes[is_leaf]], self._stops[
                    nodes[is_leaf]
                ]
            if not is_leaf.all():
                stack.append(
                    (
                        query_ids[~is_leaf].repeat(2),
                        (children[~is_leaf, None] + (0, 1)).ravel(),
                    )
                )

    def leaves(self, larger_than: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets into `rows` of leaves with more than `larger_than` rows."""
        mask = (self._first_child < 0) & (self._stops - self._starts > larger_than)
        return self._starts[mask], self._stops[mask]

    @property
    def rows(self) -> np.ndarray:
        """The row indices in leaf order."""
        return self._rows


def _excess(counts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.maximum(counts - limits, 0), dtype=np.int16)
