"""Verify letter order for the candidate leaves returned by a letter-count search.

Each leaf contains anagrams, which letter counts cannot distinguish. Small leaves are scanned in full. Large leaves are
indexed by each word's single-letter deletions, and a query word is compared only with rows that share a deletion key.
The lookup cost therefore scales with word length rather than with the number of anagrams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tieout.arrays import chunk_by_load, expand_ranges
from tieout.llm.letter_tree import LetterTree

# Leaves with more rows than this use an index lookup instead of a full scan. Does not affect results.
LARGE_LEAF_THRESHOLD = 32

_LETTERS_PER_BATCH = 2**20

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class LetterOrder:
    """Verifies single-edit matches against the equal-length words of `tree`, each given as a row of `code_points`."""

    def __init__(
        self,
        tree: LetterTree,
        code_points: np.ndarray,
        crowded_leaf: int = LARGE_LEAF_THRESHOLD,
    ):
        self._rows = tree.rows
        self._spelled = code_points
        self._crowded_leaf = crowded_leaf
        self._length = code_points.shape[1]
        factors = np.random.default_rng(0).integers(
            2**64, size=self._length + 1, dtype=np.uint64
        )
        self._leaf_factor = factors[0]
        self._place_factor = factors[1]
        self._letter_factors = factors[2:]

        starts, stops = tree.leaves(larger_than=crowded_leaf)
        leaves, positions = expand_ranges(starts, stops)
        keys = self._keys(code_points[self._rows[positions]], starts[leaves])
        sort_idx = np.argsort(keys)
        self._sorted_keys, self._keyed_rows = (
            keys[sort_idx],
            self._rows[positions][sort_idx // self._length],
        )

    def near(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Pairs:
        """Yield (query row, tree row) pairs at edit distance 1 from the leaves `LetterTree.near` found for `queries`.

        Query words must all have the same length as the tree's words, or all be one letter shorter.
        """
        verify = (
            _is_single_insertion
            if queries.shape[1] < self._length
            else _is_ascending_substitution
        )
        for query_rows, tree_rows in self.candidates(queries, query_ids, starts, stops):
            is_match = verify(queries[query_rows], self._spelled[tree_rows])
            yield query_rows[is_match], tree_rows[is_match]

    def candidates(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Pairs:
        """Yield the distinct candidate pairs for `near` to verify letter by letter."""
        is_large = stops - starts > self._crowded_leaf
        if not is_large.all():
            yield from self._whole_leaves(
                query_ids[~is_large], starts[~is_large], stops[~is_large]
            )
        if is_large.any():
            yield from self._looked_up(queries, query_ids[is_large], starts[is_large])

    def _whole_leaves(
        self, query_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Pairs:
        for batch in chunk_by_load((stops - starts) * self._length, _LETTERS_PER_BATCH):
            range_idx, positions = expand_ranges(starts[batch], stops[batch])
            yield query_ids[batch][range_idx], self._rows[positions]

    def _looked_up(
        self, queries: np.ndarray, query_ids: np.ndarray, leaves: np.ndarray
    ) -> Pairs:
        for batch in chunk_by_load(
            np.full(len(query_ids), self._length), _LETTERS_PER_BATCH
        ):
            keys = self._keys(queries[query_ids[batch]], leaves[batch])
            key_idx, positions = expand_ranges(
                *(
                    self._sorted_keys.searchsorted(keys, side)
                    for side in ("left", "right")
                )
            )
            encoded_pairs = (
                query_ids[batch][key_idx // self._length] * len(self._rows)
                + self._keyed_rows[positions]
            )
            yield np.divmod(np.unique(encoded_pairs), len(self._rows))

    def _keys(self, words: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return a hash of (leaf, edit position, remaining letters) for each word and edit position."""
        prefix = np.cumsum(words[:, : self._length - 1] * self._letter_factors, axis=1)
        suffix = np.cumsum(
            words[:, words.shape[1] - self._length + 1 :] * self._letter_factors, axis=1
        )
        prefix, suffix = (np.pad(sums, ((0, 0), (1, 0))) for sums in (prefix, suffix))
        positions = np.arange(self._length, dtype=np.uint64) * self._place_factor
        return (
            prefix
            + suffix[:, -1:]
            - suffix
            + positions
            + leaves.astype(np.uint64)[:, None] * self._leaf_factor
        ).ravel()


def _is_ascending_substitution(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Check if rows differ at exactly one position, where `other` is greater. The reverse query finds the rest."""
    return ((one != other).sum(axis=1) == 1) & (one <= other).all(axis=1)


def _is_single_insertion(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Check, row by row, whether `long` equals `short` with one letter inserted."""
    return (
        np.logical_and.accumulate(short == long[:, :-1], axis=1)
        | (short == long[:, 1:])
    ).all(axis=1)
