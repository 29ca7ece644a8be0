"""Indexed block search matches exhaustive search while scoring a fraction of the pairs. All data is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tieout import Weights
from tieout.arrays import normalize_rows
from tieout.functions.dates import DAY_MICROS
from tieout.functions.money import UNITS_PER_CENT
from tieout.operators.block_search import (
    NO_FLOOR,
    TopKSpec,
    _top_k_by_index,
    _top_k_in_tiles,
)
from tieout.operators.tile_scores import BatchScorer, ScoringRules
from tieout.text.model import VectorSpace

LAGS = [
    {"lag_days": lag, "p_date": p}
    for lag, p in ((-4, 0.02), (0, 0.6), (1, 1.0), (2, 0.6), (9, 0.3))
]
WEIGHTINGS = tuple(
    Weights(*weights)
    for weights in (
        (0.6, 0.3, 0.1),
        (0.1, 0.1, 0.8),
        (4.2, 2.9, 5.5),
        (-1, 2, 1),
        (1, -2, 0),
        (1, 1, -1),
        (0, 0, 0),
    )
)


def block(
    num_queries: int, num_candidates: int, lag_sign: int = 1, edge_cases: bool = False
) -> tuple:
    """Build the scoring rules, record batch and tile for one block.

    `edge_cases` adds times of day, sub-cent amounts, cell assignments and per-row score thresholds.
    """
    rng = np.random.default_rng(0)
    num_rows = num_queries + num_candidates + 1
    vectors = normalize_rows(rng.integers(-2, 3, (400, 5)))
    timestamps = rng.integers(
        -10, 20, num_rows
    ) * DAY_MICROS + edge_cases * rng.integers(0, 4, num_rows) * (DAY_MICROS // 4)
    cents = rng.integers(-20, 200, num_rows) * rng.choice([1, 50, 500], num_rows)
    columns = {
        "features": (rng.random(num_rows) ** 3 * len(vectors)).astype(int),
        "moment": pa.array(timestamps, mask=rng.random(num_rows) < 0.03),
        "cents": pa.array(cents, mask=rng.random(num_rows) < 0.03),
        "lags": [[]] * (num_rows - 1) + [LAGS],
    }
    if edge_cases:
        columns["cent_parts"] = rng.integers(-2, 2, num_rows) * (UNITS_PER_CENT // 4)
        columns["cell"] = rng.integers(0, 3, num_rows)
        columns["bars"] = rng.choice(
            [NO_FLOOR, 0.0, 0.5, 0.9], (num_rows, len(WEIGHTINGS))
        ).tolist()
    rules = ScoringRules(
        lambda codes: VectorSpace(codes.to_numpy(), vectors), 10.0, lag_sign
    )
    return (
        rules,
        pa.record_batch(columns),
        (
            slice(0, num_queries),
            slice(num_queries, num_rows - 1),
            slice(num_rows - 1, num_rows),
        ),
    )


def run_kernel(
    kernel, spec: TopKSpec, rules: ScoringRules, batch: pa.RecordBatch, tile: tuple
) -> np.ndarray:
    return np.array(
        sorted(
            row for chunk in kernel(rules, spec, batch, [tile]) for row in zip(*chunk)
        )
    )


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("lag_sign", [1, -1])
@pytest.mark.parametrize(
    ("candidates", "keep", "floor"),
    [(3000, 1, 0.5), (3000, 3, NO_FLOOR), (2, 3, NO_FLOOR)],
)
def test_index_matches_exhaustive_search(candidates, keep, floor, lag_sign, odd):
    args = TopKSpec(WEIGHTINGS, keep, floor), *block(300, candidates, lag_sign, odd)
    np.testing.assert_allclose(
        run_kernel(_top_k_by_index, *args), run_kernel(_top_k_in_tiles, *args), 0, 1e-13
    )


@pytest.fixture
def scored(monkeypatch) -> list[int]:
    pair_counts = []
    original_amount_scores = BatchScorer.amount_scores

    def spy_amount_scores(scorer, queries, candidates):
        pair_counts.append(len(queries))
        return original_amount_scores(scorer, queries, candidates)

    monkeypatch.setattr(BatchScorer, "amount_scores", spy_amount_scores)
    return pair_counts


def test_reusing_best_match_across_weightings_reduces_scoring_passes(scored):
    weightings = tuple(Weights(0.1 * i, 0.9 - 0.1 * i, 0.1) for i in range(8, 0, -1))
    block_args = block(500, 5000)
    for weights in weightings:
        run_kernel(_top_k_by_index, TopKSpec((weights,), 1, NO_FLOOR), *block_args)
    baseline_passes = len(scored)
    scored.clear()
    assert (
        len(run_kernel(_top_k_by_index, TopKSpec(weightings, 1, NO_FLOOR), *block_args))
        == 8 * 500
    )
    assert len(scored) < baseline_passes / 2


@pytest.mark.parametrize("weights", WEIGHTINGS[:3])
def test_index_scores_under_one_percent_of_pairs(scored, weights):
    assert (
        len(
            run_kernel(
                _top_k_by_index, TopKSpec((weights,), 1, NO_FLOOR), *block(1000, 40_000)
            )
        )
        == 1000
    )
    assert sum(scored) < 1000 * 40_000 / 100


@pytest.mark.parametrize("amounts", [1, 20_000])
def test_index_prunes_tied_candidates_with_same_text_and_date(scored, amounts):
    rules, batch, tile = block(200, 20_000)
    indices = np.arange(batch.num_rows)
    cents = np.where(indices < 200, -5000, indices % amounts)
    tied_batch = pa.record_batch(
        {
            "features": indices * 0,
            "moment": indices * 0,
            "cents": cents,
            "lags": batch["lags"],
        }
    )
    actual = run_kernel(
        _top_k_by_index, TopKSpec((Weights(),), 2, NO_FLOOR), rules, tied_batch, tile
    )
    assert actual[:, :2].tolist() == [
        [query, candidate] for query in range(200) for candidate in (200, 201)
    ]
    assert sum(scored) < 200 * 20
