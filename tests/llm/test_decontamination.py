"""Tests for detecting verbatim and reparameterised benchmark leaks without flagging clean documents."""

from __future__ import annotations

import random
import re
from collections.abc import Callable

import numpy as np
import pytest
from tieout.llm.bloom import build_filter, may_contain
from tieout.llm.decontamination import (
    REPARAMETERISED,
    VERBATIM,
)
from tieout.llm.queries import benchmark_leaks

pytestmark = pytest.mark.concurrent

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} carried {2} {4} of flour to the bakery and handed {3} {4} over to {1} before lunch. "
    "How much flour was left with {5} once {6} had said goodbye to {1} at the door?"
)
ITEM = QUESTION_TEMPLATE.format("Natalia", "Omar", "48", "12", "kg", "Natalia", "she")
SHORT_ITEM = "why do cats purr loudly"
REPETITIVE_TEMPLATE = "{} has {} apples in a basket. {} has {} apples in a basket. Who has more apples in a basket today?"

PASSAGES = {
    ITEM: VERBATIM,
    ITEM.upper(): VERBATIM,
    ITEM.lower().replace(" ", " | "): VERBATIM,
    ITEM.replace("before lunch.", "before lunch, as one does on market day."): VERBATIM,
    " ".join(ITEM.split()[:13]): VERBATIM,
    " ".join(ITEM.split()[:12]): None,
    QUESTION_TEMPLATE.format(
        "Jürgen", "Li", "1,250.5", "three", "pounds", "Jürgen", "he"
    ): REPARAMETERISED,
    QUESTION_TEMPLATE.format(
        "Omar", "Natalia", "12", "48", "kg", "Omar", "they"
    ): REPARAMETERISED,
    QUESTION_TEMPLATE.format("Ada", "Li", "7", "3", "tons", "Li", "he"): None,
    REPETITIVE_TEMPLATE.format("Ada", 5, "Li", 9): REPARAMETERISED,
    "Why do cats purr loudly?": VERBATIM,
    "why do cats purr": None,
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": VERBATIM,
    "2 4 6 8 10 12 14 16 18 20 22 24 26 28": None,
}


def build_reference_matcher(item: str) -> Callable[[str], object]:
    """Build a regex matcher for any 13-word n-gram of the item, or the full item with substituted values.

    Substitutes must be of the same type (number, unit or name), and repeated values must be replaced consistently.
    """
    patterns = [
        r"\d[\d,.]*|twelve|two hundred",
        "kg|miles|dollars|hours",
        r"[A-Z]\w+(?: [A-Z]\w+)?",
    ]
    groups = {}

    def build_slot_pattern(match: re.Match) -> str:
        if match[0] in groups:
            return f"(?P={groups[match[0]]})"
        return f"(?P<{groups.setdefault(match[0], f'slot{len(groups)}')}>{patterns[match.lastindex - 1]})"

    ngrams = (
        re.escape(" ".join(item.split()[i : i + 13]))
        for i in range(len(item.split()) - 12)
    )
    return re.compile(
        "|".join(
            [
                re.sub(
                    "|".join(f"({pattern})" for pattern in patterns),
                    build_slot_pattern,
                    item,
                ),
                *ngrams,
            ]
        )
    ).search


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(3000).selectExpr("xxhash64(id) AS hash")
    bloom_filter = build_filter(hashes_df, "hash").value
    assert (
        len(
            may_contain(
                bloom_filter, hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
            )
        )
        == 3000
    )
    assert (
        len(
            may_contain(
                bloom_filter,
                np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64),
            )
        )
        < 20
    )
