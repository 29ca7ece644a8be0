"""Sketches, samples and approximate searches stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import BruteForce, group_by_key, top_pairs
from tests.compare import assert_same_rows
from tests.made_up import TINY_TILES, read_rows
from tieout.operators.neighbors import NeighborSearch
from tieout.operators.reports import sample_report, with_match_type
from tieout.plans import inputs
from tieout.plans.profiling import approx_distinct_values, dominant_amounts
from tieout.plans.reporting import audit_sample
from tieout.plans.triage import approx_confidence_quantiles

pytestmark = pytest.mark.concurrent


def neighbor_recall(reference: BruteForce, neighbors_df) -> float:
    """Validate the (text, rank, neighbor, score) rows and return their recall@5 against the brute-force reference."""
    corpus = np.array(
        [
            reference.vector(text)
            for text in {row["description"] or "" for row in reference.register}
        ]
    )
    by_text = group_by_key(neighbors_df.collect(), lambda row: row[0])
    hits = []
    assert set(by_text) == {row["description"] or "" for row in reference.bank}
    for text, rows in by_text.items():
        _, ranks, neighbors, scores = zip(*sorted(rows))
        assert (
            ranks == (1, 2, 3, 4, 5)
            and len(set(neighbors)) == 5
            and list(scores) == sorted(scores, reverse=True)
        )
        assert np.allclose(
            scores,
            [
                reference.vector(text) @ reference.vector(neighbor)
                for neighbor in neighbors
            ],
        )
        hits += list(
            np.array(scores) >= np.sort(corpus @ reference.vector(text))[-5] - 1e-9
        )
    return np.mean(hits)


def test_approximate_neighbors_meet_target_recall(spark, larger_data_dir):
    run = inputs.reconciliation(spark, larger_data_dir)
    neighbors_df = NeighborSearch(
        run.ledgers.bank, run.ledgers.register, run.model
    ).approximate(cell_texts=64)
    ranked_df = neighbors_df.select("text", "neighbor_rank", "neighbor", "text_score")
    assert 0.93 < neighbor_recall(BruteForce(larger_data_dir), ranked_df) < 1


def test_approximate_neighbors_handle_cells_smaller_than_k(odd_run, odd_truth):
    search = NeighborSearch(
        odd_run.ledgers.bank, odd_run.ledgers.register, odd_run.model, tiles=TINY_TILES
    )
    ranked_df = search.approximate(cell_texts=4).select(
        "text", "neighbor_rank", "neighbor", "text_score"
    )
    assert neighbor_recall(odd_truth, ranked_df) > 0.93


@pytest.mark.parametrize("odd", [True, False])
def test_approx_distinct_counts_are_within_tolerance(
    spark, odd_dir, larger_data_dir, odd
):
    data_dir, groups = odd_dir if odd else larger_data_dir, {}
    for side, table in zip(("bank", "register"), inputs.LEDGER_TABLES):
        groups[side, "all"] = rows = read_rows(data_dir, table)
        groups |= group_by_key(
            rows, lambda row: (side, str(row["txn_date"] or "undated")[:7])
        )
    estimates = approx_distinct_values(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in estimates:
        for estimate, column in zip(row[3:], ("amount", "description")):
            assert estimate == pytest.approx(
                len({record[column] for record in groups[row[:2]]} - {None}), rel=0.03
            )


def test_dominant_amounts_returns_most_frequent(spark, odd_dir, odd_truth):
    counts = Counter(
        (row["account_id"], row["amount"])
        for row in odd_truth.bank
        if row["amount"] is not None
    )
    top_keys = sorted(counts, key=lambda key: (-counts[key], key))[:50]
    assert_same_rows(
        dominant_amounts(spark, odd_dir),
        [(rank, *key, counts[key]) for rank, key in enumerate(top_keys, 1)],
    )


def test_approx_quantiles_are_within_rank_error(spark, odd_dir, odd_truth):
    bank_by_account = {
        row["account_id"]: row["bank_code"] for row in read_rows(odd_dir, "accounts")
    }
    pairs_by_bank = group_by_key(
        top_pairs(odd_truth.residual_pairs), lambda row: bank_by_account.get(row[0])
    )
    quantiles = approx_confidence_quantiles(spark, odd_dir).collect()
    expected = [
        (bank, percent, len(rows))
        for bank, rows in pairs_by_bank.items()
        for percent in (5, 25, 50, 75, 95)
    ]
    assert_same_rows([row[:3] for row in quantiles], expected)
    for bank, percent, n, value in quantiles:
        scores = sorted(row[3] for row in pairs_by_bank[bank])
        assert (
            value in scores
            and bisect_left(scores, value)
            <= n * percent / 100
            <= bisect_right(scores, value) + 1
        )


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, larger_data_dir):
    report_df = with_match_type(inputs.reconciliation(spark, larger_data_dir).outcomes)
    sample = audit_sample(spark, larger_data_dir).collect()
    assert_same_rows(sample, sample_report(report_df.repartition(3), ["account_id"]))
    by_stratum = group_by_key(sample, lambda row: row[:2])
    positions = []
    for key, rows in group_by_key(
        report_df.collect(), lambda row: (row.account_id, row.match_type)
    ).items():
        pairs, sample_size = sorted(
            (row.line_id, row.entry_id) for row in rows
        ), math.ceil(len(rows) / 20)
        assert sorted(row.draw_no for row in by_stratum[key]) == list(
            range(1, sample_size + 1)
        )
        assert {(row.stratum_rows, row.weight) for row in by_stratum[key]} == {
            (len(rows), len(rows) / sample_size)
        }
        positions += {
            (pairs.index((row.line_id, row.entry_id)) + 0.5) / len(rows)
            for row in by_stratum[key]
        }
    assert len(positions) == len(sample) and abs(
        np.mean(positions) - 0.5
    ) < 1 / math.sqrt(len(positions))
