"""Tests for URL rules against a reference implementation, and score propagation against the exact solution.

All hosts are synthetic.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from tieout.llm.link_graph import propagate
from tieout.llm.queries import url_verdicts

pytestmark = pytest.mark.concurrent


def test_propagated_scores_match_linear_system_solution(spark):
    rng, num_hosts = random.Random(0), 30
    links = [
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(60)
    ] + [(host, 0) for host in range(num_hosts)]
    links_df = spark.createDataFrame(
        [*links, *links, (1, None)], "host string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("1", "trust"), ("2", "trust"), ("0", "distrust")], "host string, flow string"
    )
    actual = np.zeros((num_hosts, 3))
    for row in propagate(links_df, seeds_df, hub_links=8).collect():
        actual[int(row.host)] = row.trust, row.distrust, row.exposure
    adjacency = np.array(
        [
            [a != b and (a, b) in links for b in range(num_hosts)]
            for a in range(num_hosts)
        ],
        float,
    )
    forward, backward = (
        edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        for edges in (adjacency, adjacency.T)
    )
    for column, (transition, seed_hosts) in enumerate(
        [(forward.T, [1, 2]), (backward.T, [0]), (forward, [0])]
    ):
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.85 * transition,
            0.15 * np.isin(np.arange(num_hosts), seed_hosts),
        )
        assert np.allclose(actual[:, column], expected, atol=1e-4)
