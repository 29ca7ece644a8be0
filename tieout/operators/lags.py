"""Models and statistics for clearing lag, the number of days a transaction takes to clear.

Everything here works on histograms with one row per lag, so window and map sizes are bounded by the date range
regardless of the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.scores import round_score
from tieout.operators.frames import union_by_name, sum_counts
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

# An account with at most this many dated seeds has too little data to estimate its own lag distribution.
SPARSE_ACCOUNT_SEEDS = 10


def count_lags(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count pairs per key and `lag_days` into column `n`. Pairs with a missing date are excluded."""
    return (
        pairs.filter("lag_days IS NOT NULL")
        .groupBy(*keys, "lag_days")
        .agg(F.expr("count(*) AS n"))
    )


def with_lag_probabilities(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each lag's `probability`, and `p_date`, which is normalized to 1 for the most frequent lag."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    return counts.selectExpr(
        "*",
        f"n / sum(n) {over_clause} AS probability",
        f"n / max(n) {over_clause} AS p_date",
    )


def learn_lags(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the empirical lag distribution per key, without smoothing or trimming."""
    return with_lag_probabilities(count_lags(pairs, keys), keys)


def pool_sparse_accounts(
    seeds: DataFrame, accounts: DataFrame, sparse_threshold: int = SPARSE_ACCOUNT_SEEDS
) -> tuple[DataFrame, DataFrame]:
    """Return lag models in which sparse accounts fall back to their bank's pooled model, and the ids of those accounts."""
    counts = materialize(count_lags(seeds, ["account_id"]))
    account_banks = accounts.select("account_id", "bank_code").filter(
        F.col("bank_code").isNotNull()
    )
    pooled_counts = sum_counts(
        counts.join(account_banks, "account_id"), ["bank_code", "lag_days"], ["n"]
    )
    bank_models = materialize(
        with_lag_probabilities(pooled_counts, ["bank_code"])
        .groupBy("bank_code")
        .agg(F.collect_list(F.struct("lag_days", "p_date")).alias("pool"))
    )
    dense_accounts = (
        counts.groupBy("account_id")
        .agg(F.sum("n").alias("seeds"))
        .filter(F.col("seeds") > sparse_threshold)
    )
    pooled_accounts = join_lookup(
        account_banks.join(dense_accounts, "account_id", "anti"),
        bank_models,
        ["bank_code"],
    )
    lags = union_by_name(
        with_lag_probabilities(
            counts.join(pooled_accounts, "account_id", "anti"), ["account_id"]
        ),
        pooled_accounts.select("account_id", F.inline("pool")),
    )
    return lags.select("account_id", "lag_days", "p_date"), pooled_accounts.select(
        "account_id"
    )


def summarize_lags(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the lag count, range, mean, and exact median and 95th percentile per key. `counts` may have a finer grain."""
    window = Window.partitionBy(*keys)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("seeds") * percent, F.col("lag_days")
            )
        )

    return (
        sum_counts(counts, [*keys, "lag_days"], ["n"])
        .withColumns(
            {
                "reached": F.sum("n").over(window.orderBy("lag_days")),
                "seeds": F.sum("n").over(window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("seeds"),
            F.min("lag_days").alias("min_lag"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max("lag_days").alias("max_lag"),
            (F.sum(F.col("lag_days") * F.col("n")) / F.sum("n")).alias("mean_lag"),
        )
    )


def measure_drift(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute, per key and `month_start`, the total variation distance from the lags of the key's previous month."""
    window = Window.partitionBy(*keys).orderBy("month_start")
    zero = F.lit(0.0)
    abs_diffs = F.map_zip_with(
        "shares",
        "earlier",
        lambda _, curr, prev: F.abs(F.nvl(curr, zero) - F.nvl(prev, zero)),
    )
    drift = round_score(
        F.aggregate(F.map_values(abs_diffs), zero, lambda acc, x: acc + x) / 2
    )
    return (
        sum_counts(counts, [*keys, "month_start", "lag_days"], ["n"])
        .groupBy(*keys, "month_start")
        .agg(
            F.sum("n").alias("seeds"),
            F.min_by("lag_days", F.struct(-F.col("n"), "lag_days")).alias("modal_lag"),
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("lag_days", "n")))
            ).alias("counts"),
        )
        .withColumn(
            "shares", F.transform_values("counts", lambda _, n: n / F.col("seeds"))
        )
        .withColumns(
            {
                "previous_month": F.lag("month_start").over(window),
                "earlier": F.lag("shares").over(window),
            }
        )
        .select(
            *keys,
            "month_start",
            "seeds",
            "modal_lag",
            "previous_month",
            drift.alias("drift"),
        )
    )
