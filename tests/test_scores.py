"""Test that the search kernel and column expressions compute bit-identical confidence scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tieout import MatchConfig, Reconciliation, Weights
from tieout.functions.scores import SCORE_UNITS, SCORE_COLUMNS, confidence
from tieout.operators.tile_scores import to_score_units, weighted_sums

WEIGHT = st.integers(-10, 10).map(lambda tenths: tenths / 10) | st.floats(-5, 5)


@settings(deadline=None, max_examples=8, database=None, derandomize=True)
@given(weights=st.builds(Weights, WEIGHT, WEIGHT, WEIGHT), seed=st.integers(0, 1000))
def test_kernel_rounding_matches_column_expression(spark, weights, seed):
    # Multiples of 1/512 with weights in tenths produce many rounding ties at the ninth decimal place.
    components = np.random.default_rng(seed).integers(-512, 513, (3, 1, 20_000)) / 512
    components_df = spark.createDataFrame(
        pa.table(dict(zip(SCORE_COLUMNS, components[:, 0])))
    )
    for weighting in (weights, Weights()):
        column_scores = (
            components_df.select(confidence(weighting)).toArrow()[0].to_numpy()
        )
        assert np.array_equal(
            to_score_units(weighted_sums(np.array([weighting]), components)).ravel()
            / SCORE_UNITS,
            column_scores,
        )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "config", [MatchConfig(), MatchConfig(Weights(0.7, 0.1, 0.2), amount_scale=3.3)]
)
def test_search_and_explain_return_same_components_and_confidence(odd_run, config):
    run = Reconciliation(
        odd_run.ledgers.bank, odd_run.ledgers.register, odd_run.model, config
    )
    candidates_df = run.search.best(run.lags, keep=20)
    explained_df = run.explain(
        run.ledgers.with_both(candidates_df.select("account_id", "line_id", "entry_id"))
    )
    columns = ["line_id", "entry_id", "p_date", "amount_score", "confidence_score"]
    assert sorted(rows_of(candidates_df.select(*columns))) == sorted(
        rows_of(explained_df.select(*columns))
    )
