"""Group spelling variants using range queries on k-d trees of letter-count vectors.

A single edit adds a letter, removes one, or both, so it changes a word's letter counts by an L1 distance of at most
two. There is one k-d tree per word length. Each word queries the tree for its own length to find substitutions and
the tree for the next length to find insertions, pruning out-of-range bounding boxes. Candidates are then verified by
letter order.

Spark builds and traverses the upper levels of each tree, down to *cells* of bounded size; tasks handle the rest
locally. A cell that no axis splits well, such as a large set of anagrams, is salted, and `letter_order` narrows down
the candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.arrays import matrix_to_lists
from tieout.llm.letter_order import LetterOrder
from tieout.llm.letter_tree import LetterTree, code_points, letter_counts
from tieout.llm.rows import text_or_empty
from tieout.llm.words import ascii_lower, extract_words
from tieout.operators.frames import first_n_per_key
from tieout.operators.skew import find_skewed_keys, join_lookup, salt_skewed_keys
from tieout.operators.tiles import Tile, map_tiles
from tieout.scratch import materialize, materialize_with_count, inline_or_materialize

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"

MAX_WORDS_PER_CELL = 32_768
SEARCHES_PER_CELL_WORD = 4

# Split a cell only if the smaller side gets at least this fraction of its words, which keeps the upper tree shallow.
MIN_SPLIT_FRACTION = 1 / 8


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return `doc_id` and the ASCII-lowercased `word` for every maximal run of at least `min_length` letters.

    Null and empty texts produce no rows. Duplicate input rows produce duplicate occurrences.
    """
    occurrences = docs.select(
        "doc_id",
        F.explode(
            extract_words(text_or_empty(), f"{letter_pattern}{{{min_length},}}+")
        ).alias("word"),
    )
    return occurrences.withColumn("word", ascii_lower(F.col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    # A filter on the word would be pushed down, evaluating the word expression twice for every occurrence.
    word_counts = occurrences.groupBy("word").agg(
        F.when(F.length("word") >= min_length, F.count("*")).alias("n")
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: float = 5, cell_words: int = MAX_WORDS_PER_CELL
) -> DataFrame:
    """Map each `word` in a vocabulary with counts `n` to its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is a word's
    neighbour count. Its `form` is the most frequent neighbour, with ties broken by code point order, provided that
    neighbour's count `form_n` is at least `dominance` times the word's own. Its `root` is the end of the chain of
    forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null words, empty words and words without a positive count are dropped.
    Words may be of any length, an empty vocabulary returns no rows, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(f"dominance must exceed 1, got {dominance}")
    words = materialize(
        vocabulary.groupBy("word")
        .agg(F.expr("if(word != '', bigint(sum(n)), 0) AS n"))
        .filter("n > 0")
    )
    symmetric_pairs = F.expr(
        "inline(array((word, other, other_n), (other AS word, word AS other, n AS other_n)))"
    )
    most_frequent = F.min(
        F.struct((-F.col("other_n")).alias("rarity"), "other", "other_n")
    )
    neighbours = (
        find_one_edit_pairs(words, cell_words)
        .select(symmetric_pairs)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent.alias("best"))
    )
    dominant_form = F.when(
        F.col("best.other_n") >= F.col("n") * dominance, F.col("best")
    )
    with_forms = materialize(
        words.join(neighbours, "word", "left")
        .select(
            "word",
            dominant_form["other"].alias("form"),
            "n",
            "n_near",
            dominant_form["other_n"].alias("form_n"),
        )
        .fillna({"n_near": 0})
    )
    with_roots = with_forms.join(
        _resolve_roots(
            with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        ),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(
    words: DataFrame, cell_words: int = MAX_WORDS_PER_CELL
) -> DataFrame:
    """Return each pair of distinct, non-empty words at edit distance one, once, as `word`, `n`, `other`, `other_n`."""
    # A cell is identified by its path of left and right branches from the root.
    root_words = words.selectExpr("word", "n", "length(word) AS length", "'' AS cell")
    indexed = materialize(
        root_words.withColumn(
            "counts", F.arrow_udf(_letter_count_vectors, "array<tinyint>")("word")
        )
    )

    # Every query may add one letter. It may also remove one, but only when searching words of the same length.
    target_lengths = F.expr(
        "inline(array((length, 1 AS to_lose), (length + 1 AS length, 0 AS to_lose)))"
    )
    queries = indexed.select(
        "word", "n", "counts", "cell", target_lengths, F.lit(1).alias("to_gain")
    )
    cell_keys = ["length", "cell"]
    while not (splits := _choose_splits(indexed, cell_keys, cell_words)).isEmpty():
        indexed = materialize(
            _assign_child_cells(join_lookup(indexed, splits, cell_keys, "left")).select(
                *indexed.columns
            )
        )
        queries = _route_searches(
            join_lookup(queries, splits, cell_keys, "left")
        ).select(*queries.columns)

    indexed = indexed.select(*cell_keys, "word", "n")
    queries = materialize(queries.select(*cell_keys, "word", "n"))
    indexed, queries = salt_skewed_keys(
        indexed, [queries], cell_keys, "word", cell_words, "part"
    )
    max_queries = cell_words * SEARCHES_PER_CELL_WORD
    return map_tiles(
        salt_skewed_keys(
            queries, [indexed], [*cell_keys, "part"], "word", max_queries, "turn"
        ),
        [*cell_keys, "part", "turn"],
        _search_cells,
        copied=[{"word": "word", "n": "n"}, {"other": "word", "other_n": "n"}],
        computed="inserted boolean",
    )


def _choose_splits(
    indexed: DataFrame, cell_keys: Sequence[str], cell_words: int
) -> DataFrame:
    """Choose the `axis` and threshold `cut` that split each oversized cell most evenly. Counts <= `cut` go left."""
    oversized_cells = find_skewed_keys(
        indexed, cell_keys, cell_words
    ).withColumnRenamed("count", "size")
    left_size = F.sum(F.count("*")).over(
        Window.partitionBy(*cell_keys, "axis").orderBy("cut")
    )
    candidates = (
        join_lookup(indexed, oversized_cells, cell_keys)
        .select(*cell_keys, "size", F.posexplode("counts").alias("axis", "cut"))
        .groupBy(*cell_keys, "size", "axis", "cut")
        .agg(F.least(left_size, F.col("size") - left_size).alias("parted"))
        .filter(F.col("parted") >= F.col("size") * MIN_SPLIT_FRACTION)
    )
    return inline_or_materialize(
        first_n_per_key(
            candidates, cell_keys, [F.desc("parted"), "axis", "cut"]
        ).select(*cell_keys, "axis", "cut")
    )


def _assign_child_cells(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "cell", F.expr("nvl2(axis, cell || if(counts[axis] <= cut, 'l', 'r'), cell)")
    )


def _route_searches(queries: DataFrame) -> DataFrame:
    """Route each query to its child cell, and also to the sibling if it borders the split and has the edit budget."""
    sibling_expr = """CASE counts[axis] - cut
        WHEN 0 THEN (cell || 'r' AS cell, to_lose, to_gain - 1 AS to_gain)
        WHEN 1 THEN (cell || 'l' AS cell, to_lose - 1 AS to_lose, to_gain) END"""
    routed = _assign_child_cells(queries.withColumn("across", F.expr(sibling_expr)))
    exploded = routed.selectExpr(
        "word",
        "n",
        "counts",
        "length",
        "inline(array((cell, to_lose, to_gain), across))",
    )
    return exploded.filter("to_lose >= 0 AND to_gain >= 0")


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping. Chains are short because counts rise along them."""
    while True:
        joined = join_lookup(edges, edges.toDF("root", "further"), ["root"], "left")
        updated = joined.selectExpr(
            "word", "nvl(further, root) AS root", "further IS NOT NULL AS moved"
        )
        updated, num_changed = materialize_with_count(updated, "moved")
        edges = updated.drop("moved")
        if not num_changed:
            return edges


def _letter_count_vectors(words: pa.Array) -> pa.Array:
    return matrix_to_lists(letter_counts(words.to_pylist()))


def _search_cells(
    batch: pa.RecordBatch, tiles: Sequence[Tile]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Tile kernel: yield the query row index, matched row index and insertion flag of every one-edit pair."""
    words = batch.column("word").to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, words), np.intp)
    for queries, indexed in tiles:
        if indexed.start == indexed.stop or queries.start == queries.stop:
            continue
        indexed_length = lengths[indexed.start]
        tree = LetterTree(letter_counts(words[indexed]))
        letter_order = LetterOrder(
            tree, code_points(words[indexed]).reshape(-1, indexed_length)
        )
        for query_length in np.unique(lengths[queries]):
            query_rows = queries.start + np.flatnonzero(
                lengths[queries] == query_length
            )
            query_codes = code_points(words[query_rows]).reshape(-1, query_length)
            is_insertion = query_length < indexed_length
            for candidates in tree.near(
                letter_counts(words[query_rows]), lost=int(not is_insertion), gained=1
            ):
                for query_idx, match_idx in letter_order.near(query_codes, *candidates):
                    yield query_rows[query_idx], indexed.start + match_idx, np.full(
                        len(query_idx), is_insertion
                    )
