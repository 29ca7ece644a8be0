"""Streaming jobs that incrementally maintain seed matches and lag models. The input is stacked ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name, sum_counts
from tieout.operators.lags import with_lag_probabilities
from tieout.operators.seeding import count_by_amount
from tieout.sources.clustered import apply_pushdown_filters
from tieout.sources.stored import BatchTable, VersionedTable
from tieout.streaming.job import StreamJob

_AMOUNT_KEYS = ["account_id", "amount"]
_AMOUNT_KEY_SCHEMA = "account_id bigint, amount decimal(18,2)"


class SeedStream(StreamJob):
    """Maintains seed matches (unique-amount pairs), retracting a seed when its amount recurs in either ledger.

    The state store holds one fixed-size aggregate per account and amount, however often that amount occurs. A
    duplicated amount can never be a seed again, so the current seeds are all seeds found so far, anti-joined with
    the duplicated amounts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "account_id bigint, line_id bigint, entry_id bigint, amount decimal(18,2), lag_days int"
        self._found = BatchTable(spark, f"{folder}/seeds", schema, ["account_id"])
        self._recurred = BatchTable(
            spark, f"{folder}/recurred", _AMOUNT_KEY_SCHEMA, ["account_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        shared_amounts = count_by_amount(stream, ["account_id"]).filter(
            "bank_count > 0 AND register_count > 0"
        )
        return shared_amounts.select(
            *_AMOUNT_KEYS, "line_id", "entry_id", "lag_days", "shared_unique"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._recurred.append(batch_df.filter("NOT shared_unique"), batch_id)
        self._found.append(batch_df.filter("shared_unique"), batch_id)

    def result(self) -> DataFrame:
        return self._seeds()

    def _seeds(self, before: int | None = None) -> DataFrame:
        all_seeds = self._found.read(before)
        return all_seeds.join(self._recurred.read(before), _AMOUNT_KEYS, "anti").select(
            *all_seeds.columns
        )


class LagModelStream(SeedStream):
    """Maintains each bank's lag model, incrementing counts for new seeds and decrementing them for retracted ones.

    Only accounts with a duplicated amount in the micro-batch are searched for seeds to retract.
    """

    def __init__(self, spark: SparkSession, folder: str, accounts: DataFrame):
        super().__init__(spark, folder)
        self._banks = accounts.select("account_id", "bank_code")
        self._counts = VersionedTable(
            spark, f"{folder}/lags", "bank_code string, lag_days int, n bigint"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        new_seeds = batch_df.filter("shared_unique")
        duplicate_amounts = batch_df.filter("NOT shared_unique")
        previous_seeds = apply_pushdown_filters(
            self._seeds(before=batch_id), duplicate_amounts.select("account_id")
        )
        retracted_seeds = previous_seeds.join(duplicate_amounts, _AMOUNT_KEYS, "semi")
        deltas = (
            union_by_name(
                new_seeds.withColumn("n", F.lit(1)),
                retracted_seeds.withColumn("n", F.lit(-1)),
            )
            .filter(F.col("lag_days").isNotNull())
            .transform(sum_counts, ["account_id", "lag_days"], ["n"])
            .join(self._banks, "account_id", "left")
        )
        counts = sum_counts(
            union_by_name(self._counts.read(before=batch_id), deltas),
            ["bank_code", "lag_days"],
            ["n"],
        )
        self._counts.write(counts, batch_id)

    def result(self) -> DataFrame:
        return with_lag_probabilities(
            self._counts.read().filter(F.col("n") > 0), ["bank_code"]
        )
