"""Learn description aliases and cluster spelling variants across all accounts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import normalize_description, spelling
from tieout.operators.components import MAX_LINKS_PER_TASK, connected_components
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

# Two spellings that differ by one deletion are linked only if the shorter has at least this many letters.
MIN_LETTERS = 5


def learn_aliases(pairs: DataFrame) -> DataFrame:
    """Return the most frequent register description for each normalized bank description in the matched pairs."""
    pair_counts = materialize(
        pairs.groupBy(
            normalize_description(F.col("description_bank")).alias("bank_text"),
            normalize_description(F.col("description_check")).alias("register_text"),
            "account_id",
        ).count()
    ).filter("bank_text <> '' AND register_text <> ''")
    account_counts = pair_counts.groupBy("bank_text").agg(
        F.count_distinct("account_id").alias("account_count")
    )
    return (
        pair_counts.groupBy("bank_text", "register_text")
        .agg(F.sum("count").alias("uses"))
        .groupBy("bank_text")
        .agg(
            F.min(F.struct(-F.col("uses"), "register_text"))["register_text"].alias(
                "register_text"
            ),
            (F.max("uses") / F.sum("uses")).alias("share"),
            F.sum("uses").alias("seeds"),
            F.count("*").alias("wordings"),
        )
        .join(account_counts, "bank_text")
        .select(
            "bank_text", "register_text", "share", "seeds", "account_count", "wordings"
        )
    )


def cluster_spellings(
    ledger: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Cluster spellings connected by single-letter deletions, and label each cluster with its most frequent spelling."""
    counts = ledger.groupBy(spelling(F.col("description")).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    spellings = materialize(
        counts.withColumn("node", F.monotonically_increasing_id())
    ).filter("spelling <> ''")
    links = _find_deletion_links(spellings).withColumn("graph", F.lit(0))
    members = materialize(
        spellings.join(
            connected_components(links, ["graph"], max_links_per_task), "node", "left"
        ).select(
            "spelling", "row_count", F.coalesce("component", "node").alias("family")
        )
    )
    clusters = members.groupBy("family").agg(
        F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias(
            "usual_spelling"
        ),
        F.count("*").alias("family_size"),
        F.sum("row_count").alias("family_rows"),
    )
    return join_lookup(members, clusters, ["family"]).drop("family")


def _find_deletion_links(spellings: DataFrame) -> DataFrame:
    """Find spellings that differ by one deletion by joining on fingerprints, then verifying the edit distance."""
    fingerprint_udf = F.arrow_udf(_fingerprints, "bigint")
    deletions_udf = F.arrow_udf(_deletion_fingerprints, "array<bigint>")
    length = F.length("spelling")
    shorter = spellings.filter(length >= MIN_LETTERS).select(
        F.col("node").alias("a"), fingerprint_udf("spelling").alias("key")
    )
    longer = spellings.filter(length > MIN_LETTERS).select(
        F.col("node").alias("b"),
        F.explode(F.array_distinct(deletions_udf("spelling"))).alias("key"),
    )
    texts = spellings.select("node", "spelling")
    return (
        longer.join(materialize(shorter), "key")
        .join(texts.toDF("a", "short"), "a")
        .join(texts.toDF("b", "long"), "b")
        .filter(
            (F.length("long") == F.length("short") + 1)
            & (F.levenshtein("short", "long", 1) == 1)
        )
        .select("a", "b")
    )


def _hash_prefix_sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text offsets and two prefix sums of character codes, weighted by their own and by the previous position.

    Each position has a random weight, and a fingerprint is the weighted sum over a text, modulo 2**64. A deletion shifts
    later characters left by one, so all deletion fingerprints of a text can be computed in linear time.
    """
    strings = texts.to_pylist()
    lengths = np.array([len(text) for text in strings], np.intp)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    char_codes = np.frombuffer("".join(strings).encode("ascii"), np.uint8)
    positions = np.arange(len(char_codes)) - np.repeat(offsets[:-1], lengths)
    weights = np.random.PCG64(0).random_raw(lengths.max(initial=0) + 1).view(np.int64)
    prefix_sums, shifted_sums = (
        np.concatenate([[0], np.cumsum(char_codes * weights[positions + shift])])
        for shift in (1, 0)
    )
    return offsets, prefix_sums, shifted_sums


def _fingerprints(texts: pa.Array) -> pa.Array:
    offsets, prefix_sums, _ = _hash_prefix_sums(texts)
    return pa.array(np.diff(prefix_sums[offsets]))


def _deletion_fingerprints(texts: pa.Array) -> pa.Array:
    offsets, prefix_sums, shifted_sums = _hash_prefix_sums(texts)
    prefix_hashes = prefix_sums[:-1] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    suffix_hashes = (
        np.repeat(shifted_sums[offsets[1:]], np.diff(offsets)) - shifted_sums[1:]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), prefix_hashes + suffix_hashes
    )
