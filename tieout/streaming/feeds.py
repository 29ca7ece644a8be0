"""Streaming jobs that prepare the bank feed for matching by deduplicating lines and embedding new descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.text import filled
from tieout.sources.stored import BatchTable
from tieout.sources.tables import ENTRY_SCHEMA
from tieout.streaming.job import StreamJob
from tieout.text.word_vectors import WordVectorModel

LINE_DEDUP_KEYS = (
    "account_id",
    "transaction_id",
    "txn_date",
    "description",
    "amount",
    "txn_type",
    "balance",
)


class LineDeduplicationStream(StreamJob):
    """Appends each statement line to a ledger table once, dropping duplicates no matter how late they arrive."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"account_id bigint, {ENTRY_SCHEMA}, balance decimal(18,2), line_id bigint"
        )
        self._ledger = BatchTable(spark, f"{folder}/ledger", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream, LINE_DEDUP_KEYS, F.min("line_id").alias("line_id")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._ledger.read()


class EmbeddingStream(StreamJob):
    """Maintains a table of description embeddings, computing them only for previously unseen texts."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, model: WordVectorModel):
        super().__init__(spark, folder)
        self._model = model
        schema = "description string, known_words int, embedding array<double>"
        self._store = BatchTable(spark, f"{folder}/embeddings", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.withColumn("description", filled(F.col("description"))),
            ["description"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.append(self._model.embed(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._store.read()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode; keys are null-safe.

    The cost of a micro-batch depends on its size, not on the history. Unlike `dropDuplicates`, this deduplicates
    before the shuffle, so a key repeated millions of times causes no skew. A key is new as long as all its rows
    share the same batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )
