"""Exact set similarity join over the token sets within one tile.

Candidates are pruned by a prefix filter on their rarest tokens (see `prefix_index`), a size filter, and the Hamming
distance between their bit signatures. Where these filters are not selective enough, as with long texts over a small
vocabulary, overlaps are computed by matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from tieout.arrays import chunk_by_load, expand_ranges
from tieout.functions.scores import SCORE_PLACES

_MAX_PAIRS_PER_BATCH = 65_536
_MAX_TOKENS_PER_BATCH = 1_000_000
_MATRIX_ROWS = 256

# Subtracted from the similarity threshold so that floating-point error and rounding never drop a valid pair.
_EPSILON = 1e-6

# Number of 64-bit words in a set's signature. Each token sets one bit.
_WORDS = 2

# Per this many tokens in a set, verifying an index hit costs about as much as one pair in a matrix product.
_TOKENS_PER_PAIR = 32

PairBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_similar_sets(
    left: pa.Array, right: pa.Array, min_similarity: float
) -> PairBatches:
    """Yield bounded batches of (left indices, right indices, rounded cosine similarities).

    Each pair that meets `min_similarity`, which must be positive, is emitted exactly once.
    """
    threshold = max(min_similarity - _EPSILON, min_similarity / 2)
    sizes = [sets.value_lengths().to_numpy().astype(np.int64) for sets in (left, right)]
    eligible = [
        _filter_by_size(side_sizes, other_sizes, threshold)
        for side_sizes, other_sizes in (sizes, sizes[::-1])
    ]
    if not all(map(len, eligible)):
        return
    encoded = pa.concat_arrays(
        [left.take(eligible[0]).flatten(), right.take(eligible[1]).flatten()]
    ).dictionary_encode()
    tokens = np.split(encoded.indices.to_numpy(), [sizes[0][eligible[0]].sum()])
    pairs_per_token = np.multiply(
        *(np.bincount(ids, minlength=len(encoded.dictionary)) for ids in tokens)
    )
    token_ranks = np.argsort(np.argsort(pairs_per_token))
    queries, candidates = (
        _TokenSets(token_ranks[ids], size[rows])
        for ids, size, rows in zip(tokens, sizes, eligible)
    )
    for query_idx, candidate_idx, overlap in _count_shared_tokens(
        queries, candidates, threshold
    ):
        scores = (
            overlap
            / np.sqrt(queries.sizes[query_idx] * candidates.sizes[candidate_idx])
        ).round(SCORE_PLACES)
        is_similar = scores >= min_similarity
        yield eligible[0][query_idx[is_similar]], eligible[1][
            candidate_idx[is_similar]
        ], scores[is_similar]


class _TokenSets:
    """Token sets in ascending order of size, with token ids assigned rarest first."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self._stops = np.cumsum(sizes)
        self._owners = np.repeat(np.arange(len(sizes)), sizes)
        self._keys = np.sort(self._owners << 32 | tokens)
        self._tokens = self._keys & 0xFFFFFFFF
        words = np.zeros(_WORDS * len(sizes), np.uint64)
        np.bitwise_or.at(
            words,
            tokens // 64 % _WORDS * len(sizes) + self._owners,
            1 << (tokens % 64).astype(np.uint64),
        )
        self.signatures = words.reshape(_WORDS, -1)

    def prefixes(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return (set indices, tokens) for the prefix tokens: those that could be the first shared with a similar set."""
        in_prefix = (
            np.arange(len(self._owners))
            <= (self._stops - np.ceil(threshold**2 * self.sizes))[self._owners]
        )
        return self._owners[in_prefix], self._tokens[in_prefix]

    def tokens_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        set_idx, positions = expand_ranges(
            self._stops[rows] - self.sizes[rows], self._stops[rows]
        )
        return set_idx, self._tokens[positions]

    def have(self, rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        keys = rows << 32 | tokens
        return self._keys.take(self._keys.searchsorted(keys), mode="clip") == keys


def _compatible_size_ranges(
    sizes: np.ndarray, sorted_sizes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each size, the index range of `sorted_sizes` that a similar set can fall in."""
    return sorted_sizes.searchsorted(sizes * threshold**2), sorted_sizes.searchsorted(
        sizes / threshold**2
    )


def _filter_by_size(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the indices of sets that have a set of compatible size on the other side, smallest set first."""
    rows = np.flatnonzero(
        np.less(*_compatible_size_ranges(sizes, np.unique(other_sizes), threshold))
    )
    return rows[np.argsort(sizes[rows])]


def _count_shared_tokens(
    queries: _TokenSets, candidates: _TokenSets, threshold: float
) -> PairBatches:
    """Yield batches of candidate pairs with their shared token counts."""
    (query_idx, query_tokens), (candidate_idx, candidate_tokens) = queries.prefixes(
        threshold
    ), candidates.prefixes(threshold)
    low, high = _compatible_size_ranges(queries.sizes, candidates.sizes, threshold)
    postings = np.sort(candidate_tokens << 32 | candidate_idx)
    starts, stops = (
        postings.searchsorted(query_tokens << 32 | bound[query_idx])
        for bound in (low, high)
    )
    hit_counts = np.bincount(query_idx, stops - starts, len(low)).astype(np.int64)
    is_dense = hit_counts * (1 + queries.sizes // _TOKENS_PER_PAIR) > high - low
    stops = np.where(is_dense[query_idx], starts, stops)

    def verify_candidates(rows: slice) -> PairBatches:
        prefix_slice = slice(*query_idx.searchsorted([rows.start, rows.stop]))
        prefix_idx, posting_idx = expand_ranges(
            starts[prefix_slice], stops[prefix_slice]
        )
        return _overlap_by_lookup(
            queries,
            candidates,
            query_idx[prefix_slice][prefix_idx],
            postings[posting_idx] & 0xFFFFFFFF,
            threshold,
        )

    yield from chain.from_iterable(
        map(
            verify_candidates,
            chunk_by_load(hit_counts * ~is_dense, _MAX_PAIRS_PER_BATCH),
        )
    )
    for rows in _split_into_blocks(np.flatnonzero(is_dense)):
        for columns in _split_into_blocks(np.arange(low[rows[0]], high[rows[-1]])):
            overlap = _overlap_by_matmul(queries, candidates, rows, columns)
            row, column = np.nonzero(
                overlap
                >= threshold
                * np.sqrt(np.outer(queries.sizes[rows], candidates.sizes[columns]))
            )
            yield rows[row], columns[column], overlap[row, column]


def _overlap_by_lookup(
    queries: _TokenSets,
    candidates: _TokenSets,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    threshold: float,
) -> PairBatches:
    hamming_distance = sum(
        np.bitwise_count(a[query_idx] ^ b[candidate_idx])
        for a, b in zip(queries.signatures, candidates.signatures)
    )
    query_sizes = queries.sizes[query_idx]
    candidate_sizes = candidates.sizes[candidate_idx]
    may_match = (
        query_sizes + candidate_sizes - hamming_distance
        >= 2 * threshold * np.sqrt(query_sizes * candidate_sizes)
    )
    query_idx, candidate_idx = np.divmod(
        np.unique(query_idx[may_match] << 32 | candidate_idx[may_match]), 1 << 32
    )
    for chunk in chunk_by_load(queries.sizes[query_idx], _MAX_TOKENS_PER_BATCH):
        pair_idx, tokens = queries.tokens_of(query_idx[chunk])
        yield query_idx[chunk], candidate_idx[chunk], np.bincount(
            pair_idx, candidates.have(candidate_idx[chunk][pair_idx], tokens)
        )


def _overlap_by_matmul(
    queries: _TokenSets, candidates: _TokenSets, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    sides = queries.tokens_of(rows), candidates.tokens_of(columns)
    vocab_size = max(tokens.max() for _, tokens in sides) + 1
    is_shared = np.logical_and(
        *(np.bincount(tokens, minlength=vocab_size) for _, tokens in sides)
    )
    token_columns = np.cumsum(is_shared) * is_shared
    indicator_matrices = [
        np.zeros((len(sets), is_shared.sum() + 1), np.float32)
        for sets in (rows, columns)
    ]
    for matrix, (set_idx, tokens) in zip(indicator_matrices, sides):
        matrix[set_idx, token_columns[tokens]] = is_shared[tokens]
    return indicator_matrices[0] @ indicator_matrices[1].T


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _MATRIX_ROWS]
        for start in range(0, len(rows), _MATRIX_ROWS)
    ]
