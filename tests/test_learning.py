"""Tests that validate trained models against optimality conditions or on held-out accounts."""

from __future__ import annotations

import re

import numpy as np
import pytest
from tests.compare import assert_same_rows
from tieout.functions.scores import SCORE_COLUMNS
from tieout.learning.categories import predict_categories
from tieout.sources.tables import read_table

pytestmark = pytest.mark.concurrent


def loss_and_gradient(rows, coefficients):
    """Return the mean log loss and the gradient of the L2-regularized total loss, which is zero only at the optimum."""
    features = np.array(
        [[1, *(row[column] for column in SCORE_COLUMNS)] for row in rows]
    )
    labels = np.array([row.label for row in rows])
    coefficients = np.array(coefficients)
    logits = features @ coefficients
    gradient = features.T @ (1 / (1 + np.exp(-logits)) - labels) + coefficients * [
        0,
        1,
        1,
        1,
    ]
    return np.mean(np.logaddexp(0, logits) - labels * logits), gradient


def test_category_prediction_falls_back_from_spelling_to_words_to_most_frequent(spark):
    examples = [
        ("POS FUEL 1", "Car"),
        ("POS CAFE", "Meals"),
        ("POS CAFE", "Meals"),
        ("CAFE FUEL", "Odd"),
    ]
    train_df = spark.createDataFrame(examples, "description string, category string")
    expected = [
        ("cafefuel #9", "Odd"),
        ("POS NEW FUEL", "Car"),
        ("unheard of", "Meals"),
        (None, "Meals"),
    ]
    test_df = spark.createDataFrame([row[:1] for row in expected], "description string")
    assert_same_rows(predict_categories(test_df, train_df), expected)
    assert_same_rows(
        predict_categories(test_df, train_df.limit(0)),
        [(text, None) for text, _ in expected],
    )
