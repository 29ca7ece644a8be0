"""Tests for spelling neighbours, preferred forms and roots against brute-force enumeration of single edits."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tieout.llm.letter_order import LetterOrder
from tieout.llm.letter_tree import LetterTree, code_points, letter_counts
from tieout.llm.queries import spelling_variants
from tieout.llm.spelling import group_variants

pytestmark = pytest.mark.concurrent


def reference_variants(counts: Mapping[str, int]) -> list[tuple]:
    alphabet = set("".join(counts))
    neighbours = {word: set() for word in counts}
    for word in counts:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ("", *alphabet)
        }
        for other in filter(counts.__contains__, edits - {word}):
            neighbours[word].add(other)
            neighbours[other].add(word)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def run_group_variants(spark, rows, **options):
    return group_variants(spark.createDataFrame(rows, "word string, n long"), **options)


@pytest.mark.parametrize("cell_words", [40, 10_000])
def test_no_missing_or_duplicate_pairs_for_any_cell_size(spark, cell_words):
    rng = random.Random(0)
    words = {"".join(rng.choices("abcáé😀", k=rng.randint(1, 5))) for _ in range(1200)}
    words |= set(map("".join, permutations("abcde")))
    counts = {word: rng.choice((1, 5, 25, 125, 625)) for word in sorted(words)}
    assert_same_rows(
        run_group_variants(spark, counts.items(), cell_words=cell_words),
        reference_variants(counts),
    )


def test_groups_variants_in_example_vocabulary(spark):
    # The misspellings are intentional test data.
    counts = [
        ("letters", 500),
        ("lettres", 9),
        ("leters", 60),
        ("leters", 40),
        ("letrs", 20),
        ("betters", 101),
    ]
    long_words = [("a" * 300, 5), ("a" * 299, 1), ("a" * 298 + "bb", 1)]
    invalid_rows = [(None, 9), ("", 9), ("letter", None), ("fetters", 0)]
    assert_same_rows(
        run_group_variants(spark, [*counts, *long_words, *invalid_rows]),
        [
            ("letters", None, "letters", 500, 2, None),
            ("lettres", None, "lettres", 9, 0, None),
            ("leters", "letters", "letters", 100, 2, 500),
            ("letrs", "leters", "letters", 20, 1, 100),
            ("betters", None, "betters", 101, 1, None),
            ("a" * 300, None, "a" * 300, 5, 1, None),
            ("a" * 299, "a" * 300, "a" * 300, 1, 1, 5),
            ("a" * 298 + "bb", None, "a" * 298 + "bb", 1, 0, None),
        ],
    )


def test_long_variant_chain_resolves_to_root(spark):
    chain = {"x" * length: 5**length for length in range(1, 12)}
    assert {row.root for row in run_group_variants(spark, chain.items()).collect()} == {
        "x" * 11
    }


@pytest.mark.parametrize(("lost", "gained"), [(1, 1), (0, 1), (0, 0)])
def test_letter_tree_range_search_matches_brute_force(lost, gained):
    rng = random.Random(1)
    indexed, queries = (
        letter_counts(["".join(rng.choices("abcdefg", k=k)) for _ in range(900)])
        for k in (6, 5 + lost)
    )
    tree = LetterTree(indexed)
    match_counts = np.zeros((900, 900), int)
    for query_ids, starts, stops in tree.near(queries, lost, gained):
        for query_id, start, stop in zip(query_ids, starts, stops):
            match_counts[query_id, tree.rows[start:stop]] += 1
    diffs = indexed[None].astype(int) - queries[:, None]
    assert (
        match_counts
        == (diffs.clip(min=0).sum(axis=2) <= gained)
        & (diffs.clip(max=0).sum(axis=2) >= -lost)
    ).all()


def search_word_pairs(
    indexed: list[str], queries: list[str], search_fn, **options
) -> list[tuple[str, str]]:
    """Return the sorted word pairs that `search_fn`, a `LetterOrder` method, finds across all leaves in range."""
    tree = LetterTree(letter_counts(indexed))
    query_code_points = code_points(queries).reshape(len(queries), -1)
    letter_order = LetterOrder(
        tree, code_points(indexed).reshape(len(indexed), -1), **options
    )
    leaf_batches = tree.near(
        letter_counts(queries), lost=int(len(queries[0]) == len(indexed[0])), gained=1
    )
    pairs = (
        pair
        for leaves in leaf_batches
        for rows in search_fn(letter_order, query_code_points, *leaves)
        for pair in zip(*rows)
    )
    return sorted((queries[i], indexed[j]) for i, j in pairs)


@pytest.mark.parametrize("crowded_leaf", [0, 5, 10_000])
@pytest.mark.parametrize("length", [2, 7])
def test_letter_order_matches_brute_force_for_small_and_large_leaves(
    length, crowded_leaf
):
    rng = random.Random(2)
    words, shorter_words = (
        sorted({"".join(rng.choices("abá😀", k=k)) for _ in range(600)})
        for k in (length, length - 1)
    )
    substitutions = [
        (a, b)
        for a in words
        for b in words
        if a < b and sum(map(str.__ne__, a, b)) == 1
    ]
    deletions = {
        (word[:i] + word[i + 1 :], word) for word in words for i in range(length)
    }
    insertions = sorted(pair for pair in deletions if pair[0] in shorter_words)
    assert (
        search_word_pairs(words, words, LetterOrder.near, crowded_leaf=crowded_leaf)
        == substitutions
    )
    assert (
        search_word_pairs(
            words, shorter_words, LetterOrder.near, crowded_leaf=crowded_leaf
        )
        == insertions
    )


def test_anagrams_are_not_compared_pairwise():
    words, shorter_words = (
        list(map("".join, permutations(letters))) for letters in ("abcdefgh", "abcdefg")
    )
    assert len(search_word_pairs(words, words, LetterOrder.candidates)) == len(words)
    assert len(search_word_pairs(words, shorter_words, LetterOrder.candidates)) == len(
        words
    )
