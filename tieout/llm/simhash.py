"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add only one entry to the search. Distinct fingerprints are
linked using the byte-position index in `byte_index`, and each connected component forms a group.
"""

from __future__ import annotations

from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.byte_index import MAX_POSTING_LIST_ROWS, spanning_links
from tieout.llm.rows import doc_key, pack_rows, unpack_rows, text_or_empty
from tieout.llm.words import hash_strings, limit_arrow_batch_size
from tieout.operators.components import connected_components
from tieout.operators.frames import first_n_per_key
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# The most shingles that a 16-bit counter can accumulate without overflowing.
MAX_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text column as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the space-joined shingles, including duplicates. A text shorter than `shingle_words` words is treated as
    a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_posting_rows: int = MAX_POSTING_LIST_ROWS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `doc_key`, `fingerprint`, `component_id` and `is_first`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `is_first` marks each group's
    canonical document: the one with the smallest id, which is also the `component_id`. Null ids sort last, and the
    text hash breaks ties. `max_posting_rows` only tunes search performance and does not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            doc_key(),
            simhash_fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = spanning_links(
        distinct_fingerprints.select("fingerprint"), max_distance, max_posting_rows
    )
    components = connected_components(
        edges.withColumn("corpus", F.lit("all")), ["corpus"]
    ).toDF("fingerprint", "group")
    members = materialize(distinct_fingerprints.join(components, "fingerprint"))
    group_canonicals = materialize(
        members.groupBy("group").agg(F.min("first").alias("group_first"))
    )
    member_canonicals = join_lookup(members.drop("first"), group_canonicals, ["group"])
    canonical_key = F.coalesce("group_first", "first")["doc_key"].alias("leader")
    canonical_lookup = materialize(
        distinct_fingerprints.join(member_canonicals, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )
    )
    return join_lookup(fingerprints, canonical_lookup, ["fingerprint"]).selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_key = leader AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: its canonical document, unchanged. All texts with no words form one group."""
    canonical_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select("doc_key")
    )
    deduplicated = first_n_per_key(
        pack_rows(docs, doc_key()), ["doc_key"], [F.xxhash64(F.to_json("row"))]
    )
    return unpack_rows(
        deduplicated.join(materialize(canonical_keys.distinct()), "doc_key", "semi")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(64, np.int64)
    for chunk in batched(shingles, MAX_SHINGLES_PER_CHUNK):
        bit_counts += (
            np.unpackbits(hash_strings(chunk).view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view(np.int64)[0])
