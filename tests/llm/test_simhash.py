"""Tests for SimHash fingerprints and clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash
from tieout.llm.byte_index import spanning_links
from tieout.llm.queries import simhash_groups

pytestmark = pytest.mark.concurrent


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    fingerprints: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.mark.parametrize(
    ("distance", "list_rows"), [(2, 256), (2, 3), (3, 40), (0, 256), (7, 256)]
)
def test_index_components_match_brute_force_for_any_posting_list_limit(
    spark, distance, list_rows
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size, num_noisy_bits in [(250, 14), (150, 40), *[(3, 64)] * 150]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), num_noisy_bits)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = spanning_links(fingerprints_df, distance, list_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
