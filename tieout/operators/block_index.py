"""Exact top-k index lookup for each query row (seeker) in a large block, without scoring every candidate.

The block's texts are clustered, and its candidates are sorted by cluster, day and amount. A *target* confidence then
determines which clusters are similar enough, which of their days have a likely enough lag, and which amounts on those
days are close enough; each is a range scan over the sort order. The target starts just below the query row's upper
bound and is lowered until enough of the retrieved pairs meet it.

Ties are not enumerated. Among identical candidates, only the earliest can rank. Among candidates that differ only by
amount, only the earliest (the *heads*) and those close enough to score can rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, product
from typing import NamedTuple

import numpy as np

from tieout.arrays import chunk_by_load, expand_ranges_in_chunks
from tieout.functions.dates import DAY_MICROS
from tieout.functions.scores import SCORE_UNITS
from tieout.operators.tile_scores import FAR, BatchScorer, to_score_units, weighted_sums
from tieout.operators.tiles import Tile
from tieout.text.model import TextSpace

# A text used by at least one in this many candidates gets its own cluster. The rest share at most this many more.
MAX_TEXT_CLUSTERS = 128

# Target offsets below a query row's upper bound, as fractions of the total weight. Step sizes don't affect the result.
_STEPS = (0.002, 0.012, 0.05, 0.11, 0.18, 0.28, 0.42, 0.6, np.inf)

_MAX_SIMILARITIES_PER_BATCH = 2_000_000
_MAX_PAIRS_PER_BATCH = 65_536

# Subtracted from every target, as a fraction of the total weight, so float error and rounding never hide a tie.
_EPSILON = 1e-8

# Exceeds every day number, including the sentinel for a missing date.
_DAY_OFFSET = 2**27

Pairs = tuple[np.ndarray, np.ndarray]


class _SortedCandidates(NamedTuple):
    """Sorted (cluster, day) keys in `days`, with all their candidates by amount in `by_place` and the `heads` subset."""

    days: np.ndarray
    places: np.ndarray
    by_place: np.ndarray
    head_starts: np.ndarray
    heads: np.ndarray


class BlockIndex:
    """Index of a tile's candidates that can rank in a query row's top `keep`. Rows with equal `cells` are not paired."""

    def __init__(
        self,
        scorer: BatchScorer,
        tile: Tile,
        keep: int,
        cells: np.ndarray | None = None,
    ):
        self._seekers, block, lags = tile
        self._terms = scorer
        self._keep = keep
        self._cells = cells
        self._wording = [scorer.space.codes, *([] if cells is None else [cells])]
        dedup_keys = [
            column[block]
            for column in (*self._wording, scorer.moments[1], *scorer.exact_amounts)
        ]
        self._candidates = candidates = block.start + _first_positions_per_key(
            dedup_keys, keep
        )
        self._first_lag, self._p_dates = scorer.lag_table(lags)
        texts, text_idx, counts = np.unique(
            scorer.space.codes[candidates], return_inverse=True, return_counts=True
        )
        clusters = _cluster_texts(scorer.space, texts, counts)
        cluster_order = np.argsort(clusters, kind="stable")
        self._texts = texts[cluster_order]
        self._text_of = np.argsort(cluster_order)[text_idx]
        self._family_starts = np.unique(clusters[cluster_order], return_index=True)[1]
        timestamps = scorer.moments[1][candidates]
        self._has_times = (timestamps[np.abs(timestamps) < FAR] % DAY_MICROS).any()
        self._by_amount = np.argsort(scorer.cents[1][candidates], kind="stable")
        self._cents = scorer.cents[1][candidates][self._by_amount]
        self._family_of, self._amount_ranks = clusters[text_idx], np.argsort(
            self._by_amount
        )
        self._orders: dict[tuple[bool, bool], _SortedCandidates] = {}

    def best(
        self, weightings: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query rows, candidates, weightings, ranks, three score terms and confidences of the top pairs.

        `min_scores` holds the minimum confidence per query row and weighting.
        """
        date_present, amount_present = (
            np.abs(values[0][self._seekers]) < FAR
            for values in (self._terms.moments, self._terms.cents)
        )
        # A missing date or amount scores 0 against every candidate, so its weight would only loosen the upper bounds.
        for has_date, has_amount in product((True, False), repeat=2):
            queries = self._seekers.start + np.flatnonzero(
                (date_present == has_date) & (amount_present == has_amount)
            )
            if len(queries):
                yield from self._best_of(
                    queries, weightings * [1, has_date, has_amount], min_scores
                )

    def _order(self, by_day: bool, all_heads: bool) -> _SortedCandidates:
        """Build and cache a sorted candidate index.

        Without `by_day` (dates contribute nothing), all days share one key. With `all_heads` (close amounts are
        penalized), every candidate is a head, since any of them could rank first.
        """
        if (by_day, all_heads) not in self._orders:
            timestamps = self._terms.moments[1][self._candidates] * by_day
            size = len(self._candidates)
            days, day_idx = np.unique(
                _day_key(self._family_of, timestamps // DAY_MICROS), return_inverse=True
            )
            sort_keys = day_idx * size + self._amount_ranks
            group_keys = [
                *(column[self._candidates] for column in self._wording),
                timestamps,
            ]
            heads = _first_positions_per_key(
                group_keys, size if all_heads else self._keep
            )
            sort_order = np.argsort(sort_keys)
            heads = heads[np.argsort(day_idx[heads])]
            head_starts = day_idx[heads].searchsorted(np.arange(len(days) + 1))
            self._orders[by_day, all_heads] = _SortedCandidates(
                days, sort_keys[sort_order], sort_order, head_starts, heads
            )
        return self._orders[by_day, all_heads]

    def _best_of(
        self, rows: np.ndarray, weightings: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the top pairs, batching query rows by text so each text is compared with the block's about once."""
        space = self._terms.space
        sorted_rows = rows[np.argsort(space.codes[rows], kind="stable")]
        is_new_text = np.diff(space.codes[sorted_rows], prepend=-1) != 0
        compute_similarities = space.against(self._texts)
        for chunk in chunk_by_load(
            is_new_text * len(self._texts) + len(self._family_starts),
            _MAX_SIMILARITIES_PER_BATCH,
        ):
            queries = sorted_rows[chunk]
            texts, text_idx = np.unique(space.codes[queries], return_inverse=True)
            similarities = compute_similarities(texts)
            cluster_bounds = {
                use_max: (np.maximum if use_max else np.minimum).reduceat(
                    similarities, self._family_starts, axis=1
                )
                for use_max in set(weightings[:, 0] >= 0)
            }
            thresholds = min_scores[queries - self._seekers.start].T.copy()
            warm_start = np.zeros(len(queries), bool)
            for weighting_idx, (weights, p_date) in enumerate(
                zip(weightings, cycle(self._p_dates))
            ):
                text_bounds = weights[0] * cluster_bounds[weights[0] >= 0]
                current_thresholds = thresholds[weighting_idx].copy()
                ranked = self._ranked(
                    queries,
                    text_idx,
                    similarities,
                    text_bounds,
                    weights,
                    p_date,
                    current_thresholds,
                    warm_start,
                )
                for rank, row, candidate_idx, score in ranked:
                    pairs = queries[row], text_idx[row], candidate_idx, similarities
                    text_score, date_scores, amount_score = terms = self._pair_terms(
                        *pairs, self._p_dates[:, None]
                    )
                    labels = np.full(len(row), weighting_idx), np.full(len(row), rank)
                    date_score = date_scores[weighting_idx % len(date_scores), 0]
                    yield queries[row], self._candidates[
                        candidate_idx
                    ], *labels, text_score, date_score, amount_score, score
                    if self._keep == 1 and len(weightings) > 1:
                        lower_bounds = (
                            to_score_units(weighted_sums(weightings, terms)[:, 0])
                            / SCORE_UNITS
                        )
                        thresholds[:, row], warm_start[row] = (
                            np.maximum(thresholds[:, row], lower_bounds),
                            len(date_scores) == 1,
                        )

    def _ranked(
        self,
        queries: np.ndarray,
        text_idx: np.ndarray,
        similarities: np.ndarray,
        text_bounds: np.ndarray,
        weights: np.ndarray,
        p_date: np.ndarray,
        thresholds: np.ndarray,
        warm_start: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield ranked pairs, lowering each query row's target until it meets that row's threshold.

        The threshold is the row's minimum score, or the lowest of its top `keep` scores so far. A `warm_start` row
        starts at its threshold, which is a tight bound derived from its best matches under other weightings. Best
        matches under other lag models also give a bound, but a loose one.
        """
        total_weight = np.abs(weights).sum() or 1.0
        date_bounds = np.append(weights[1] * p_date, 0.0)
        if self._has_times:
            date_bounds[1:] = np.maximum(date_bounds[1:], date_bounds[:-1])
        upper_bounds = (
            text_bounds.max(axis=1)[text_idx] + date_bounds.max() + max(weights[2], 0)
        )
        tolerance = _EPSILON * max(total_weight, 1)
        keep = self._keep
        index = self._order(bool(date_bounds.any()), bool(weights[2] < 0))
        pending_rows = np.flatnonzero(upper_bounds + tolerance >= thresholds)
        upper_bounds[warm_start] = thresholds[warm_start]
        for step in _STEPS:
            if not len(pending_rows):
                return
            targets = np.maximum(thresholds, upper_bounds - step * total_weight)
            matches = []
            query_args = (
                queries[pending_rows],
                text_bounds[text_idx[pending_rows]],
                targets[pending_rows] - tolerance,
            )
            for query_idx, candidate_idx in self._reaching(
                index, *query_args, date_bounds, max(weights[2], 0)
            ):
                row = pending_rows[query_idx]
                terms = self._pair_terms(
                    queries[row], text_idx[row], candidate_idx, similarities, p_date
                )
                raw_scores = weighted_sums(weights[None], terms).ravel()
                eligible = raw_scores >= thresholds[row] - tolerance
                if self._cells is not None:
                    eligible &= (
                        self._cells[queries[row]]
                        != self._cells[self._candidates[candidate_idx]]
                    )
                matches += _top_pairs_by_rank(
                    row[eligible],
                    candidate_idx[eligible],
                    to_score_units(raw_scores[eligible]) / SCORE_UNITS,
                    keep,
                )
            pairs_by_rank = (
                _top_pairs_by_rank(*map(np.concatenate, zip(*matches)), keep)
                if matches
                else []
            )
            for row, _, score in pairs_by_rank[keep - 1 :]:
                thresholds[row] = np.maximum(thresholds[row], score)
            for rank, (row, candidate_idx, score) in enumerate(pairs_by_rank, 1):
                is_final = (thresholds[row] >= targets[row]) & (
                    score >= thresholds[row]
                )
                yield rank, row[is_final], candidate_idx[is_final], score[is_final]
            pending_rows = pending_rows[
                thresholds[pending_rows] < targets[pending_rows]
            ]

    def _reaching(
        self,
        index: _SortedCandidates,
        queries: np.ndarray,
        text_bounds: np.ndarray,
        targets: np.ndarray,
        date_bounds: np.ndarray,
        amount_bound: float,
    ) -> Iterator[Pairs]:
        """Yield each pair that could meet its query row's target once, given upper bounds on each term's contribution.

        A query row scans by amount instead if the whole block has fewer amounts in range than there are days to scan.
        """
        cents = self._terms.cents[0][queries]
        days = self._terms.moments[0][queries] // DAY_MICROS - self._first_lag
        min_deficit = targets - text_bounds.max(axis=1) - date_bounds.max()
        low, high = self._near(cents, min_deficit, amount_bound)
        query_idx, cluster = np.nonzero(
            text_bounds >= (targets - date_bounds.max() - amount_bound)[:, None]
        )
        deficit = targets[query_idx] - text_bounds[query_idx, cluster]
        min_lag, max_lag = _qualifying_lag_range(date_bounds, deficit - amount_bound)
        starts = index.days.searchsorted(_day_key(cluster, days[query_idx] - max_lag))
        stops = np.maximum(
            starts,
            index.days.searchsorted(
                _day_key(cluster, days[query_idx] - min_lag), "right"
            ),
        )
        scan_by_amount = (min_deficit > 0) & (
            high - low < np.bincount(query_idx, stops - starts, len(queries))
        )
        for row, position in expand_ranges_in_chunks(
            low, np.where(scan_by_amount, high, low), _MAX_PAIRS_PER_BATCH
        ):
            yield row, self._by_amount[position]
        for probe_idx, day in expand_ranges_in_chunks(
            starts,
            np.where(scan_by_amount[query_idx], starts, stops),
            _MAX_PAIRS_PER_BATCH,
        ):
            lags = days[query_idx[probe_idx]] - (
                index.days[day] % (2 * _DAY_OFFSET) - _DAY_OFFSET
            )
            residual = deficit[probe_idx] - date_bounds.take(lags, mode="clip")
            feasible = residual <= amount_bound
            row, day, residual = (
                query_idx[probe_idx[feasible]],
                day[feasible],
                residual[feasible],
            )
            amount_range = self._near(cents[row], residual, amount_bound)
            scan_range = (
                index.places.searchsorted(day * len(self._cents) + endpoint)
                for endpoint in amount_range
            )
            for range_idx, position in expand_ranges_in_chunks(
                *scan_range, _MAX_PAIRS_PER_BATCH
            ):
                yield row[range_idx], index.by_place[position]
            for range_idx, position in expand_ranges_in_chunks(
                *index.head_starts[[day, day + (residual <= 0)]], _MAX_PAIRS_PER_BATCH
            ):
                ranks = self._amount_ranks[index.heads[position]]
                out_of_range = (ranks < amount_range[0][range_idx]) | (
                    ranks >= amount_range[1][range_idx]
                )
                yield row[range_idx[out_of_range]], index.heads[position[out_of_range]]

    def _near(self, cents: np.ndarray, deficit: np.ndarray, weight: float) -> Pairs:
        """Return the index ranges of sorted amounts whose contribution could be positive and at least `deficit`."""
        if not weight:
            return np.zeros(len(cents), np.intp), np.zeros(len(cents), np.intp)
        # Amounts with sub-cent precision can be up to a cent closer than their rounded values suggest.
        radius = (
            ((1 - deficit.clip(0) / weight) * self._terms.amount_scale * 100 + 1)
            .clip(0, FAR)
            .astype(np.int64)
        )
        return self._cents.searchsorted(cents - radius), self._cents.searchsorted(
            cents + radius, "right"
        )

    def _pair_terms(
        self,
        queries: np.ndarray,
        text_idx: np.ndarray,
        candidate_idx: np.ndarray,
        similarities: np.ndarray,
        p_date: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        scorer = self._terms
        candidates = self._candidates[candidate_idx]
        lags = (
            scorer.moments[0][queries] - scorer.moments[1][candidates]
        ) // DAY_MICROS
        date_scores = p_date.take(lags - self._first_lag, axis=-1, mode="clip")
        return (
            similarities[text_idx, self._text_of[candidate_idx]],
            date_scores,
            scorer.amount_scores(queries, candidates),
        )


def _cluster_texts(
    space: TextSpace, texts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each text's zero-based cluster ID. Rare texts join the nearest pivot, chosen by farthest-first traversal."""
    clusters = np.arange(len(texts))
    rare_idx = np.flatnonzero(counts * MAX_TEXT_CLUSTERS < counts.sum())
    if len(rare_idx) > MAX_TEXT_CLUSTERS:
        compute_similarities = space.against(texts[rare_idx])
        max_similarity = np.full(len(rare_idx), -np.inf)
        for _ in range(MAX_TEXT_CLUSTERS):
            pivot = max_similarity.argmin()
            similarities = compute_similarities(texts[rare_idx[[pivot]]])[0]
            similarities[pivot] = np.inf
            clusters[rare_idx[similarities > max_similarity]] = rare_idx[pivot]
            np.maximum(max_similarity, similarities, out=max_similarity)
    return np.unique(clusters, return_inverse=True)[1]


def _first_positions_per_key(columns: list[np.ndarray], keep: int) -> np.ndarray:
    """Return the first `keep` positions of each composite key in `columns`, in ascending order."""
    order = np.lexsort(columns)
    exceeds_limit = np.logical_and.reduce(
        [column[order[keep:]] == column[order[:-keep]] for column in columns]
    )
    return np.sort(np.append(order[:keep], order[keep:][~exceeds_limit]))


def _day_key(clusters: np.ndarray, days: np.ndarray) -> np.ndarray:
    return (
        clusters * (2 * _DAY_OFFSET)
        + days.clip(-_DAY_OFFSET, _DAY_OFFSET - 1)
        + _DAY_OFFSET
    )


def _qualifying_lag_range(date_bounds: np.ndarray, deficit: np.ndarray) -> Pairs:
    """Return the first and last index where `date_bounds` covers `deficit`. With no deficit, every lag qualifies."""
    start_offset, end_offset = (
        np.maximum.accumulate(table).searchsorted(deficit)
        for table in (date_bounds, date_bounds[::-1])
    )
    return np.where(deficit > 0, start_offset, -_DAY_OFFSET), np.where(
        deficit > 0, len(date_bounds) - 1 - end_offset, _DAY_OFFSET
    )


def _top_pairs_by_rank(
    rows: np.ndarray, candidates: np.ndarray, scores: np.ndarray, keep: int
) -> list[tuple[np.ndarray, ...]]:
    """Return each row's top `keep` pairs, grouped by rank. Ties go to the earliest candidate."""
    pairs_by_rank = []
    while len(rows) and len(pairs_by_rank) < keep:
        max_scores = np.full(rows.max() + 1, -np.inf)
        earliest = np.full(rows.max() + 1, candidates.max())
        np.maximum.at(max_scores, rows, scores)
        tied = scores == max_scores[rows]
        np.minimum.at(earliest, rows[tied], candidates[tied])
        is_best = tied & (candidates == earliest[rows])
        pairs_by_rank.append((rows[is_best], candidates[is_best], scores[is_best]))
        rows = rows[~is_best]
        candidates = candidates[~is_best]
        scores = scores[~is_best]
    return pairs_by_rank
