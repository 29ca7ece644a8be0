"""Tests that source mixing is unbiased, deterministic and within one document of each source's target."""

from __future__ import annotations

import numpy as np
import pytest
from tieout.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    round_by_size,
    round_in_pairs,
)
from tieout.llm.queries import source_mix

pytestmark = pytest.mark.concurrent


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]
    return targets


def test_round_in_pairs_preserves_total_and_expected_values():
    chances = np.array([0.1, 0.5, 0.9, 0.3, 0.0, 0.7, 0.25])
    sizes = np.array([10, 1, 50, 7, 3, 7, 200])
    rng = np.random.default_rng(0)
    outcomes = np.array([round_in_pairs(chances, sizes, rng) for _ in range(5000)])
    assert np.allclose(outcomes @ sizes, chances @ sizes)
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 1).all()
    assert np.allclose(outcomes.mean(axis=0), chances, atol=0.025)


def plain_pivotal(
    chances: list[float], sizes: list[int], random: np.random.Generator
) -> list[float]:
    """Run sequential pivotal sampling, pairing each document with the one left fractional by the previous step."""
    mass = [probability * size for probability, size in zip(chances, sizes)]
    pivot = 0
    for i in range(1, len(mass)):
        max_increase = min(sizes[pivot] - mass[pivot], mass[i])
        max_decrease = min(mass[pivot], sizes[i] - mass[i])
        delta = (
            max_increase
            if random.random() * (max_increase + max_decrease) < max_decrease
            else -max_decrease
        )
        mass[pivot], mass[i] = mass[pivot] + delta, mass[i] - delta
        pivot = pivot if 1e-9 < mass[pivot] < sizes[pivot] - 1e-9 else i
    return [doc_mass / size for doc_mass, size in zip(mass, sizes)]


@pytest.mark.parametrize(
    ("chances", "sizes"),
    [
        ([0.1] * 15, [300, *[50] * 14]),
        ([0.4, 0.4], [90, 10]),
        ([0.1, 0.5, 0.9, 0.3, 0.0, 0.7, 0.25, 0.6], [10, 1, 50, 7, 3, 7, 200, 40]),
    ],
)
def test_round_by_size_and_pivotal_reference_preserve_total_and_expected_values(
    chances, sizes
):
    rng = np.random.default_rng(0)
    for round_fn in (round_by_size, plain_pivotal):
        outcomes = np.array(
            [round_fn(np.array(chances), np.array(sizes), rng) for _ in range(3000)]
        )
        assert np.allclose(outcomes @ sizes, np.dot(chances, sizes))
        assert ((np.abs(outcomes - 0.5) < 0.4999).sum(axis=1) <= 1).all()
        assert np.allclose(
            (rng.random((3000, 1)) < outcomes).mean(axis=0), chances, atol=0.03
        )


def test_sampling_rate_is_unbiased_for_large_documents(spark):
    docs = spark.range(3200).selectExpr(
        "id AS doc_id", "repeat('a ', if(id % 8 = 0, 30, 10)) text", "id div 8 source"
    )
    plan_df = plan_mix(docs, cyclic_weights(docs, [1]), MixConfig(share=0.25))
    assert dict(plan_df.groupBy("size").avg("copies").collect()) == pytest.approx(
        {30: 0.25, 10: 0.25}, abs=0.06
    )


def test_copies_of_heavily_duplicated_row_are_spread_across_partitions(spark):
    docs = spark.range(100_001).selectExpr(
        "7L AS doc_id", "'two words' AS text", "'hot' AS source"
    )
    weights = cyclic_weights(docs)
    config = MixConfig(share=1.5)
    histogram = plan_mix(docs, weights, config).groupBy("copies").count().collect()
    assert {copies for copies, _ in histogram} == {1, 2} and sum(
        count for _, count in histogram
    ) == 100_001
    partitions_df = (
        mix_sources(docs, weights, config)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    row_counts = [count for _, count in partitions_df.collect()]
    assert (
        sum(row_counts) == sum(copies * count for copies, count in histogram)
        and max(row_counts) < sum(row_counts) / 2
    )
