"""Predict a register category for bank rows from their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import normalize_description
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize, inline_or_materialize
from tieout.session import run_concurrently

# Below 1 so that a description's combined word votes weigh less than one labelled row that matches it exactly.
WORD_VOTE = 0.9


def predict_categories(df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add `predicted_category` to `df`, learned from the `description` and `category` columns of `labelled_df`.

    Votes from labelled rows with the same normalized description (ignoring spaces) take priority. Word-level votes
    break ties and classify unseen descriptions. They are weighted by lift, a category's share for the word minus
    its overall share, which suppresses words common to all categories. Descriptions with no informative word fall
    back to the most frequent category.
    """
    normalized_text = normalize_description(F.col("description"))
    exact_key = F.replace(F.col("form"), F.lit(" "))
    words = F.array_remove(F.array_distinct(F.split("form", " ")), "")
    descriptions = (
        df.select(normalized_text.alias("form"))
        .distinct()
        .withColumn("form_id", F.monotonically_increasing_id())
    )
    label_counts = labelled_df.groupBy(
        normalized_text.alias("form"), "category"
    ).count()
    descriptions, label_counts = run_concurrently(
        df.sparkSession,
        lambda: materialize(descriptions),
        lambda: materialize(label_counts),
    )

    exact_votes = label_counts.groupBy(exact_key.alias("spelling"), "category").agg(
        F.sum("count").alias("votes")
    )
    word_counts = (
        label_counts.withColumn("word", F.explode(words))
        .groupBy("word", "category")
        .agg(F.sum("count").alias("uses"))
    )
    category_counts = inline_or_materialize(
        label_counts.groupBy("category").agg(F.sum("count").alias("size"))
    )
    default_category, total_rows = category_counts.agg(
        F.min_by("category", F.struct(-F.col("size"), "category")), F.sum("size")
    ).first()
    word_lift = (
        word_counts.join(
            word_counts.groupBy("word").agg(F.sum("uses").alias("all_uses")), "word"
        )
        .join(category_counts, "category")
        .withColumn(
            "lift", F.col("uses") / F.col("all_uses") - F.col("size") / total_rows
        )
        .filter(F.col("lift") > 0)
    )
    word_votes = WORD_VOTE * F.col("lift") / F.col("words")
    votes = union_by_name(
        descriptions.select("form_id", exact_key.alias("spelling")).join(
            exact_votes, "spelling"
        ),
        descriptions.select(
            "form_id", F.size(words).alias("words"), F.explode(words).alias("word")
        )
        .transform(join_lookup, materialize(word_lift), ["word"])
        .withColumn("votes", word_votes.cast("decimal(18,12)")),
    )
    vote_totals = votes.groupBy("form_id", "category").agg(
        F.sum("votes").alias("votes")
    )
    top_categories = first_n_per_key(
        vote_totals, ["form_id"], [F.desc("votes"), "category"]
    ).join(descriptions, "form_id")
    predictions = materialize(
        top_categories.select("form", F.col("category").alias("predicted_category"))
    )
    return (
        join_lookup(
            df.withColumn("form", normalized_text), predictions, ["form"], "left"
        )
        .withColumn(
            "predicted_category",
            F.nvl(F.col("predicted_category"), F.lit(default_category)),
        )
        .drop("form")
    )
