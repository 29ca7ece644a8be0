"""An inverted index with prefix filtering, for texts that are compared as sets of tokens such as trigrams.

Two sets with cosine similarity of at least t share at least a fraction t squared of each set's tokens. If all sets use
the same order, rarest token first, their first shared token lies within a short prefix of both, so texts only need
to be compared within the posting lists of their prefix tokens. Extending the prefix by one position covers the second
shared token, which is used to split lists that are still large, and so on. A list is split only if that at least halves
its pair count, so highly similar texts stay in one list instead of being compared repeatedly in many.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, inline_or_materialize

TOKEN_LIST_COLUMN = "token_list"

# The root list holds all texts for a key. Each sublist is identified by at most MAX_PREFIX_TOKENS tokens.
ROOT_LIST_ID = 0
MAX_PREFIX_TOKENS = 4

# Subtracted from each similarity threshold so that floating-point error and rounding never drop a pair.
_EPSILON = 1e-6


def build_posting_lists(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tokenize: Callable[[str], Column],
    posting_pairs: int,
) -> DataFrame:
    """Assign texts to posting lists, returning the keys, `is_left`, `text` and `token_list`.

    Each left text shares a list with every right text that reaches its similarity threshold, `need`. Texts must be
    distinct per key on both sides. A pair may appear in several lists. `posting_pairs` is the estimated cost of one
    extra posting, measured in pair comparisons.
    """
    list_keys = [*keys, TOKEN_LIST_COLUMN]
    final_postings = []
    min_thresholds = materialize(left.groupBy(*keys).agg(F.min("need").alias("need")))
    combined = union_by_name(
        left.withColumn("is_left", F.lit(True)),
        join_lookup(right, min_thresholds, keys),
    )
    texts = materialize(
        combined.fillna({"is_left": False}).withColumn(
            "text_id", F.monotonically_increasing_id()
        )
    )
    postings = materialize(_build_root_postings(texts, keys, tokenize))
    for _ in range(MAX_PREFIX_TOKENS):
        split_cost = F.sum(F.least(F.size("rest"), F.col("spare") + 1)) * posting_pairs
        large_lists = inline_or_materialize(
            postings.groupBy(*list_keys)
            .agg(_pair_count().alias("pairs"), split_cost.alias("cost"))
            .filter("pairs > cost")
        )
        if large_lists.isEmpty():
            break
        sublist_postings = materialize(
            _split_by_next_token(join_lookup(postings, large_lists, list_keys, "semi"))
        )
        sublist_counts = materialize(
            sublist_postings.groupBy(*list_keys, "part")
            .agg(_pair_count().alias("pairs_left"))
            .filter("pairs_left > 0")
        )
        counts_after_split = sublist_counts.groupBy(*list_keys).agg(
            F.sum("pairs_left").alias("pairs_left")
        )
        lists_to_split = inline_or_materialize(
            large_lists.join(counts_after_split, list_keys, "left")
            .filter("2 * nvl(pairs_left, 0) <= pairs")
            .select(*list_keys)
        )
        final_postings.append(join_lookup(postings, lists_to_split, list_keys, "anti"))
        next_postings = join_lookup(
            sublist_postings,
            materialize(join_lookup(sublist_counts, lists_to_split, list_keys, "semi")),
            [*list_keys, "part"],
            "semi",
        )
        postings = materialize(
            next_postings.drop(TOKEN_LIST_COLUMN).withColumnRenamed(
                "part", TOKEN_LIST_COLUMN
            )
        )
    all_postings = union_by_name(*final_postings, postings).select(
        "text_id", TOKEN_LIST_COLUMN
    )
    return materialize(
        texts.join(all_postings, "text_id").select(
            *keys, "is_left", "text", TOKEN_LIST_COLUMN
        )
    )


def _build_root_postings(
    texts: DataFrame, keys: Sequence[str], tokenize: Callable[[str], Column]
) -> DataFrame:
    """Build one posting per text, with its prefix tokens in `rest`, sorted by ascending frequency.

    `lacking` is the minimum token overlap for a match, so at most `spare` unshared tokens can be skipped.
    """
    text_cols = [*keys, "text_id", "is_left", "need"]
    tokens = materialize(
        texts.select(*text_cols, F.explode_outer(tokenize("text")).alias("token"))
    )
    tokens_with_counts = join_lookup(
        tokens,
        materialize(tokens.groupBy(*keys, "token").count()),
        [*keys, "token"],
        "left",
    )
    sorted_tokens = F.array_compact(
        F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    )
    min_overlap = F.ceil(
        F.greatest(F.col("need") - _EPSILON, F.lit(0.0)) ** 2 * F.size("rest")
    ).cast("int")
    return (
        tokens_with_counts.groupBy(*text_cols)
        .agg(sorted_tokens.alias("rest"))
        .withColumns(
            {
                TOKEN_LIST_COLUMN: F.lit(ROOT_LIST_ID).cast("long"),
                "lacking": min_overlap,
            }
        )
        .withColumn("spare", F.greatest(F.size("rest") - F.col("lacking"), F.lit(0)))
        .withColumn("rest", F.slice("rest", 1, F.col("spare") + MAX_PREFIX_TOKENS))
        .drop("need")
    )


def _split_by_next_token(postings: DataFrame) -> DataFrame:
    """Explode each posting into one sublist (`part`) per candidate for the next shared token.

    Postings that require no further overlap also go into one extra sublist.
    """
    positions = F.expr(
        "explode(sequence(if(lacking > 0, 0, -1), least(size(rest) - 1, spare), 1))"
    )
    return postings.withColumn("place", positions).withColumns(
        {
            "part": F.xxhash64(TOKEN_LIST_COLUMN, F.get("rest", F.col("place"))),
            "rest": F.expr(
                "if(place < 0, array(), slice(rest, place + 2, size(rest)))"
            ),
            "spare": F.col("spare") - F.col("place"),
            "lacking": F.col("lacking") - 1,
        }
    )


def _pair_count() -> Column:
    return F.expr("double(count_if(is_left)) * count_if(NOT is_left)")
