"""Learn word vectors from matched descriptions, as an alternative to a pretrained model.

Each word is initialized to a random +1/-1 vector. Each pass averages the word vectors of a matched pair, then
averages the vectors of the pairs that contain a word. After a few passes, a merchant's name and the words used to
describe it have similar vectors, while words that co-occur with everything cancel out. The cost is linear in the
number of words, since word-to-word pairs are never generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.scores import round_score
from tieout.functions.text import normalize_description
from tieout.operators.ordering import OrderedGroups
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.text.model import TextModel

# One dimension for each bit of a word's hash.
EMBEDDING_DIM = 64


def learn_word_vectors(pairs: DataFrame, num_passes: int = 2) -> DataFrame:
    """Learn an embedding table for `WordVectorModel` from pairs with `description_bank` and `description_check`."""
    combined_text = normalize_description(
        F.concat_ws(" ", "description_bank", "description_check")
    )
    weighted_texts = pairs.groupBy(combined_text.alias("text")).agg(
        F.sqrt(F.count("*")).alias("weight")
    )
    occurrences = materialize(
        weighted_texts.withColumn("pair", F.monotonically_increasing_id())
        .select(
            "pair",
            "weight",
            F.explode(F.array_distinct(F.split("text", " "))).alias("word"),
        )
        .filter("word <> ''")
    )
    initial_vectors = occurrences.withColumn("bits", F.xxhash64("word")).withColumn(
        "embedding", _vector("2 * getbit(bits, {}) - 1")
    )
    word_vectors = _propagate_vectors(initial_vectors, occurrences)
    for _ in range(num_passes - 1):
        word_vectors = _propagate_vectors(
            join_lookup(occurrences, word_vectors, ["word"]), occurrences
        )
    return word_vectors


def contrast_with_next(
    pairs: DataFrame, model: TextModel, scope: Sequence[str]
) -> DataFrame:
    """Score each pair's bank text against its own register text and against that of the next pair in the scope.

    With a useful model, `own_score` exceeds `other_score` for the large majority of pairs.
    """
    texts = pairs.select(
        *scope, "line_id", "entry_id", "description_bank", "description_check"
    )
    descending_groups = OrderedGroups(
        materialize(texts.withColumn("back", F.bitwise_not("line_id"))), scope, ["back"]
    )
    other_entry = F.struct(
        F.col("entry_id").alias("other_entry_id"),
        F.col("description_check").alias("other_text"),
    )
    pairs_with_next = (
        descending_groups.previous("next", other_entry)
        .rows.filter(F.col("next").isNotNull())
        .select("*", "next.*")
    )
    scored_df = model.compare(
        model.compare(pairs_with_next, name="own_score"),
        right="other_text",
        name="other_score",
    )
    scores = (
        round_score(F.col(name)).alias(name) for name in ("own_score", "other_score")
    )
    return scored_df.select(*scope, "line_id", "entry_id", "other_entry_id", *scores)


def _propagate_vectors(
    embedded_occurrences: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Run one pass: average word vectors into pair vectors, then pair vectors back into word vectors."""
    weighted_mean = _vector("sum(weight * embedding[{}]) / sum(weight)").alias(
        "embedding"
    )
    pair_vectors = embedded_occurrences.groupBy("pair").agg(weighted_mean)
    return materialize(
        occurrences.join(pair_vectors, "pair").groupBy("word").agg(weighted_mean)
    )


def _vector(sql_template: str) -> Column:
    return F.expr(
        f"array({', '.join(sql_template.format(dim) for dim in range(EMBEDDING_DIM))})"
    ).cast("array<float>")
