"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of Parquet tables, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Every stage reads untruncated
text, passes extra columns through regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.decontamination import decontaminate
from tieout.llm.language import filter_by_language, train_language_model
from tieout.llm.mixing import cyclic_weights, mix_sources
from tieout.llm.queries import SHARDS
from tieout.llm.sharding import assign_shards, text_group_key
from tieout.llm.simhash import drop_near_duplicates
from tieout.scratch import materialize_step, release
from tieout.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or no clear language.

    Null and empty texts are dropped. On all remaining rows, including duplicates, `lang` is overwritten with the
    prediction, which corrects null or wrong labels. If no row has a `lang`, there is no training data and every text
    that contains a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs), relabel=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    A cluster is a connected component of fingerprints within Hamming distance 2. Null ids sort last, and a row hash
    breaks ties. Identical rows are deduplicated like any others, and all null, empty and blank texts form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, verbatim or with substituted values.

    Null and empty texts are kept, and null and empty benchmark items are ignored. Each row is evaluated on its own
    text, even if its id is null or not unique, so duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, so that word counts per source follow a repeating 1:2:3 ratio.

    Texts with no words are dropped. A null source is treated as a separate source and sorts last. Duplicate rows
    count as separate documents, and copies keep the original document's id, even if it is null.
    """
    return mix_sources(docs, cyclic_weights(docs))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including copies, to a slot in one of eight shards of roughly equal byte size.

    Identical texts go to the same shard unless together they exceed its target size. Null text is treated as empty
    and counts as one byte. Duplicate rows get separate slots. Existing `size`, `shard`, `slot` and `byte_offset`
    columns are overwritten.
    """
    return assign_shards(docs, SHARDS, group=text_group_key())


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
