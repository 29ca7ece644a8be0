"""Tests for language identification against a reference implementation and on held-out documents."""

from __future__ import annotations

import math
import zlib

import pytest
import regex
from tieout.llm.language import train_language_model
from tieout.llm.queries import document_languages

pytestmark = pytest.mark.concurrent


def features(word: str, order: int) -> list[str]:
    ngrams = (
        f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
    )
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def test_training_samples_rows_per_language_without_truncating_text(spark):
    word_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", f"{word_expr} AS text", "if(id < 50, 'rare', 'common') AS lang"
    )
    docs = docs.union(spark.sql("SELECT -1, repeat('the ', 600000) || 'hapax', 'rare'"))
    vocab_sizes_df = (
        train_language_model(docs, rows_per_language=200)
        .filter("order = 0")
        .groupBy("lang")
        .count()
    )
    assert dict(vocab_sizes_df.collect()) == {
        "rare": 52,
        "common": pytest.approx(200, abs=45),
    }
