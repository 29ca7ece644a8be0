"""Data profiling of stacked ledger rows, used to assess their suitability for matching before a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import filled
from tieout.operators.frames import count_of, union_by_name

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def profile_ledgers(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Profile each scope and side: missing values, distinct counts, date range and share of unique-amount rows."""
    keys = [*scope, "side"]
    amount_stats = rows.groupBy(*keys, "amount").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
        F.count_if(F.col("txn_date").isNull()).alias("null_dates"),
        F.count_if(F.trim(filled(F.col("description"))) == "").alias(
            "blank_descriptions"
        ),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    distinct_values = union_by_name(
        amount_stats,
        *(
            rows.select(*keys, name).distinct()
            for name in ("transaction_id", "description")
        ),
    )
    singleton_count = F.count(F.when(F.col("rows") == 1, F.col("amount")))
    return distinct_values.groupBy(*keys).agg(
        count_of("rows").alias("row_count"),
        count_of("null_ids").alias("null_ids"),
        count_of("null_dates").alias("null_dates"),
        count_of(F.when(F.col("amount").isNull(), F.col("rows"))).alias("null_amounts"),
        count_of("blank_descriptions").alias("blank_descriptions"),
        F.count("transaction_id").alias("distinct_ids"),
        F.count("description").alias("distinct_descriptions"),
        F.count("amount").alias("distinct_amounts"),
        singleton_count.alias("singleton_amounts"),
        (singleton_count / F.sum("rows")).alias("singleton_share"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def find_duplicate_ids(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find duplicate transaction ids per ledger and scope, classifying each as a repeated row or a reused id."""
    version_count = F.count_distinct(F.struct("txn_date", "description", "amount"))
    return (
        rows.filter(F.col("transaction_id").isNotNull())
        .groupBy("side", *scope, "transaction_id")
        .agg(
            F.count("*").alias("row_count"),
            version_count.alias("versions"),
            F.when(version_count == 1, "repeated_row")
            .otherwise("reused_id")
            .alias("finding"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def estimate_distinct_values(rows: DataFrame) -> DataFrame:
    """Estimate distinct amounts and descriptions per side and month. Totals merge the monthly HLL sketches."""
    output_cols = {"amount": "distinct_amounts", "description": "distinct_descriptions"}
    month_label = F.nvl(F.date_format("month", "yyyy-MM"), F.lit("undated"))
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in output_cols
    }
    return (
        rows.groupBy("side", F.trunc("txn_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            *(
                F.hll_sketch_agg(hash_expr, SKETCH_BITS).alias(name)
                for name, hash_expr in hashes.items()
            ),
        )
        .withColumn("period_label", F.explode(F.array(month_label, F.lit("all"))))
        .groupBy("side", "period_label")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(name)
                for sketch_col, name in output_cols.items()
            ),
        )
    )


def most_frequent_amounts(
    ledger: DataFrame, scope: Sequence[str], top_n: int = 50
) -> DataFrame:
    """Return the `top_n` most frequent combinations of scope and amount. The counts are exact."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), *scope, "amount")
    return (
        ledger.filter(F.col("amount").isNotNull())
        .groupBy(*scope, "amount")
        .count()
        .orderBy(sort_key)
        .limit(top_n)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("top"))
        .select(F.posexplode("top"))
        .select(
            (F.col("pos") + 1).alias("frequency_rank"),
            "col.*",
            (-F.col("col.rarity")).alias("estimated_rows"),
        )
        .drop("rarity")
    )
