"""Tests that the trigram index finds every similar pair and prunes nearly all unrelated ones. All data is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_TEXTS
from tieout import MatchConfig, TileSizes, TrigramModel
from tieout.operators import text_pairs
from tieout.operators.prefix_index import (
    TOKEN_LIST_COLUMN,
    ROOT_LIST_ID,
    build_posting_lists,
)
from tieout.operators.text_pairs import join_similar_texts, link_similar_texts
from tieout.operators.tiles import MAX_OUTPUT_ROWS, _rebatch_results
from tieout.text.trigrams import TrigramSpace

pytestmark = pytest.mark.concurrent


def trigrams(text: str) -> set[str]:
    padded = f" {' '.join(re.findall('[A-Za-z0-9]+', text)).lower()} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def pairwise_cosines(left: list[str], right: list[str]) -> dict[tuple[str, str], float]:
    tokens = {text: trigrams(text) for text in (*left, *right)}
    return {
        (a, b): len(tokens[a] & tokens[b])
        / max(len(tokens[a]) * len(tokens[b]), 1) ** 0.5
        for a in left
        for b in right
    }


def generate_random_texts(
    seed: int, count: int, lengths: range, alphabet: str = ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def texts_with_variants() -> tuple[list[str], list[str]]:
    bank = [
        *generate_random_texts(0, 250, range(1, 40), "abcdefghijklmnop  "),
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    return bank, [
        *(text.upper() for text in bank[::2]),
        *(text[1:] for text in bank),
        *(f"{t} x" for t in bank[::3]),
    ]


def make_posting_lists(
    spark, thresholds: dict[str, float], right_texts: list[str], posting_pairs: int
):
    left_df = spark.createDataFrame(
        [(0, *row) for row in thresholds.items()], "key int, text string, need double"
    )
    right_df = spark.createDataFrame(
        [(0, text) for text in set(right_texts)], "key int, text string"
    )
    return build_posting_lists(
        left_df, right_df, ["key"], TrigramModel().scorer(left_df).tokens, posting_pairs
    )


def test_similarity_join_matches_brute_force(spark):
    bank, register = map(Counter, texts_with_variants())
    rows = [
        (1, side, text)
        for side, texts in (("bank", bank), ("register", register))
        for text in texts.elements()
    ]
    rows += [(2, "bank", "Rent"), (2, "register", "rent!"), (2, "register", None)]
    df = spark.createDataFrame(rows, "account_id int, side string, description string")
    scores = {
        pair: round(score, 9)
        for pair, score in pairwise_cosines(bank, register).items()
    }
    expected = [
        (1, a, b, score, bank[a], register[b])
        for (a, b), score in scores.items()
        if score >= 0.833333333
    ]
    actual = join_similar_texts(
        df, TrigramModel(), MatchConfig(tiles=TileSizes(candidates=100, block=1))
    )
    assert_same_rows(actual, [*expected, (2, "Rent", "rent!", 1.0, 1, 1)])


def test_joins_many_bank_texts_without_exploding_trigrams(spark):
    bank = generate_random_texts(3, 3000, range(20, 21))
    rows = [(1, "bank", text) for text in bank] + [
        (1, "register", text.upper()) for text in bank[::10]
    ]
    df = spark.createDataFrame(rows, "account_id int, side string, description string")
    scorer = replace(
        TrigramModel().scorer(df), tokens=lambda _: pytest.fail("trigrams became rows")
    )
    actual = join_similar_texts(
        df, scorer, MatchConfig(tiles=TileSizes(candidates=200, block=32))
    )
    assert_same_rows(
        actual, [(1, text, text.upper(), 1.0, 1, 1) for text in bank[::10]]
    )


@pytest.mark.parametrize(
    "tiles", [TileSizes(), TileSizes(candidates=150, block=1, seekers=100)]
)
def test_link_counts_and_components_match_brute_force(spark, tiles):
    rng = random.Random(0)
    words = generate_random_texts(4, 14, range(3, 9))
    memos = (
        [" ".join(rng.choices(words, k=rng.randrange(40, 300))) for _ in range(90)]
        for _ in range(2)
    )
    sides = {
        side: Counter([*texts, *next(memos)])
        for side, texts in zip(("bank", "register"), texts_with_variants())
    }
    pairs = [
        pair
        for pair, score in pairwise_cosines(*sides.values()).items()
        if round(score, 9) >= 0.833333333
    ]
    pairs = [tuple(zip(sides, pair)) for pair in pairs]
    components = {
        (side, text): sha256(f"{side}:{text}".encode()).hexdigest()
        for side in sides
        for text in sides[side]
    }
    while unmerged_pairs := [
        (left, right) for left, right in pairs if components[left] != components[right]
    ]:
        for left, right in unmerged_pairs:
            components[left] = components[right] = min(
                components[left], components[right]
            )
    degrees = Counter(node for pair in pairs for node in pair)
    rows = [(1, side, text) for side in sides for text in sides[side].elements()]
    df = spark.createDataFrame(rows, "account_id int, side string, description string")
    expected = [
        (1, side, text, sides[side][text], id_, degrees[side, text])
        for (side, text), id_ in components.items()
    ]
    assert len(pairs) > 2 * len(expected)
    assert_same_rows(
        link_similar_texts(df, TrigramModel(), MatchConfig(tiles=tiles)), expected
    )


def test_large_kernel_output_is_split_into_bounded_batches():
    batches = [
        pairs
        for (pairs,) in _rebatch_results(
            [(np.arange(5),), (np.arange(5, 25 * MAX_OUTPUT_ROWS),)]
        )
    ]
    assert max(map(len, batches)) == MAX_OUTPUT_ROWS
    assert np.array_equal(np.concatenate(batches), np.arange(25 * MAX_OUTPUT_ROWS))


@pytest.mark.parametrize("least", [0.05, 0.5, 0.833333333, 1.0, 1.2])
def test_indexed_tile_finds_all_pairs_meeting_threshold(least):
    bank, register = texts_with_variants()
    texts = [*bank, *register]
    tile = (slice(0, len(bank)), slice(len(bank), len(bank) + len(register)))
    batches = text_pairs._find_similar_set_pairs(
        TrigramSpace, least, pa.record_batch({"features": texts}), [tile]
    )
    actual = {
        (texts[left_idx], texts[right_idx])
        for batch in batches
        for left_idx, right_idx, _ in zip(*batch)
    }
    assert actual == {
        pair
        for pair, score in pairwise_cosines(bank, register).items()
        if round(score, 9) >= least
    }


@pytest.mark.parametrize("choices", [(0.5, 5 / 6, 1.0), (-1.0, 0.0, 0.3, *[0.9] * 30)])
def test_pairs_meeting_threshold_share_posting_list_after_splitting(spark, choices):
    bank, register = texts_with_variants()
    thresholds = {text: random.Random(text).choice(choices) for text in bank}
    rows_by_text = group_by_key(
        make_posting_lists(spark, thresholds, register, posting_pairs=0).collect(),
        lambda row: (row.is_left, row.text),
    )
    list_ids = {
        key: {row[TOKEN_LIST_COLUMN] for row in rows}
        for key, rows in rows_by_text.items()
    }
    assert not any(ROOT_LIST_ID in ids for ids in list_ids.values())
    expected_pairs = [
        (a, b)
        for (a, b), score in pairwise_cosines(bank, register).items()
        if score >= thresholds[a]
    ]
    assert all(list_ids[True, a] & list_ids[False, b] for a, b in expected_pairs)


def test_cost_for_unrelated_texts_is_subquadratic_and_far_below_brute_force(spark):
    def estimate_cost(count: int) -> int:
        left, right = (
            generate_random_texts(seed, count, range(20, 21), "abcdefghij")
            for seed in (1, 2)
        )
        grouped = make_posting_lists(
            spark, dict.fromkeys(left, 5 / 6), right, posting_pairs=2
        ).groupBy(TOKEN_LIST_COLUMN)
        list_costs = grouped.agg(
            F.expr("count_if(is_left) * count_if(NOT is_left) + 2 * count(*) AS work")
        )
        return list_costs.agg(F.sum("work")).first()[0]

    small_cost = estimate_cost(1500)
    large_cost = estimate_cost(6000)
    assert large_cost < 4**1.5 * small_cost and large_cost < 6000**2 / 50


def test_near_duplicate_texts_stay_in_root_posting_list(spark):
    texts = [f"monthly subscription payment received {i}" for i in range(100)]
    posting_lists = make_posting_lists(
        spark, dict.fromkeys(texts, 5 / 6), texts, posting_pairs=0
    )
    assert_same_rows(
        posting_lists.groupBy(TOKEN_LIST_COLUMN).count(), [(ROOT_LIST_ID, 200)]
    )
