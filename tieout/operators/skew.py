"""Join and grouping helpers for skewed keys.

Adaptive query execution splits skewed joins only for some plan shapes, and it measures skew in bytes, so it misses
keys whose rows are near-duplicates. The operators here count rows and salt explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.scratch import MAX_INLINE_ROWS, inline_or_materialize
from tieout.session import get_parallelism
from tieout.sources.files import get_file_size

# Approximate row count above which a join key is salted, and the sampling fraction used to estimate that count.
HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE = 0.01

# Target input size for a sort task, in rows or in file bytes.
TASK_ROWS = 500_000
TASK_FILE_BYTES = 16 * 2**20

_FILES_MEASURED = 8


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct, possibly skewed `rows` to a lookup `table` with few rows per key (inner, left, semi or anti).

    Spark chooses the join strategy. The hottest keys are salted in case it shuffles, which costs an extra pass
    over the keys of `rows`. That pass is skipped if the table's files are small enough for Spark to broadcast.
    """
    keys = list(keys)
    if is_broadcastable(table) or (hot_keys := _sample_hot_keys(rows, keys)).isEmpty():
        return rows.join(table, keys, how)
    salted_rows, salted_table = (
        _with_salt_counts(df, hot_keys, keys).select(*df.columns, salt.alias("_salt"))
        for df, salt in ((rows, _hash_salt(*rows.columns)), (table, _explode_salts()))
    )
    return salted_rows.join(salted_table, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's input files fit the broadcast threshold. A table with no files counts as small."""
    return _fits_broadcast_threshold(table.sparkSession, table.inputFiles())


def estimate_task_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate the tasks needed to keep partitions of `rows` bounded, from `row_count` or else sampled file sizes."""
    spark = rows.sparkSession
    if row_count is not None:
        return max(get_parallelism(spark), row_count // TASK_ROWS)
    files = sorted(rows.inputFiles())
    sizes = [
        get_file_size(spark, file)
        for file in files[:: len(files) // _FILES_MEASURED + 1]
    ]
    return max(
        get_parallelism(spark),
        sum(sizes) * len(files) // (max(len(sizes), 1) * TASK_FILE_BYTES),
    )


def spread(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition `rows` by `keys` for a window or aggregation, if `tasks` exceeds the session's parallelism."""
    return (
        rows.repartition(tasks, *keys)
        if tasks > get_parallelism(rows.sparkSession)
        else rows
    )


def flag_hot_keys(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a boolean column `name` flagging the hottest keys, each of which is guaranteed to have over 100 rows."""
    files = rows.inputFiles()
    if (files and _fits_broadcast_threshold(rows.sparkSession, files)) or (
        hot_keys := _sample_hot_keys(rows, keys)
    ).isEmpty():
        return rows.withColumn(name, F.lit(False))
    return _with_salt_counts(rows, hot_keys, keys).select(
        *rows.columns, F.col("_salts").isNotNull().alias(name)
    )


def salt_skewed_keys(
    rows: DataFrame,
    copied: Sequence[DataFrame],
    keys: Sequence[str],
    hash_column: str,
    max_rows: int,
    name: str,
    key_counts: DataFrame | None = None,
) -> list[DataFrame]:
    """Salt each key that occurs more than `max_rows` times in `rows`, and replicate the other inputs across its salts.

    The salt is a hash of `hash_column` and is added as column `name`. Pass `key_counts`, as returned by
    `find_skewed_keys`, to avoid recounting. Returns the salted `rows` followed by the `copied` inputs.
    """
    key_counts = (
        find_skewed_keys(rows, keys, max_rows) if key_counts is None else key_counts
    )
    if key_counts.isEmpty():
        return [df.selectExpr("*", f"0L AS {name}") for df in (rows, *copied)]
    salt_counts = key_counts.selectExpr(*keys, f"ceil(count / {max_rows}) AS _salts")
    inputs_with_salts = [
        (rows, _hash_salt(F.lit(name), hash_column)),
        *((df, _explode_salts()) for df in copied),
    ]
    return [
        join_lookup(df, salt_counts, keys, "left").select(*df.columns, salt.alias(name))
        for df, salt in inputs_with_salts
    ]


def find_skewed_keys(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys that have more than `max_rows` rows, with their `count`."""
    return inline_or_materialize(
        rows.groupBy(*keys).count().filter(f"count > {max_rows}")
    )


def _sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to `MAX_INLINE_ROWS` hot keys found by sampling, each with its required salt count in `_salts`.

    Any key beyond that limit accounts for less than 1 / `MAX_INLINE_ROWS` of the rows, too few to overload a task.
    """
    num_salts = F.least(
        F.ceil(F.col("count") / (HOT_KEY_ROWS * HOT_KEY_SAMPLE)),
        F.lit(get_parallelism(rows.sparkSession)),
    )
    sample = rows.select(*keys).sample(HOT_KEY_SAMPLE, seed=0)
    key_counts = (
        sample.groupBy(F.struct(*keys).alias("_hot_key"))
        .count()
        .withColumn("_salts", num_salts)
    )
    return inline_or_materialize(
        key_counts.filter("_salts > 1")
        .orderBy(F.desc("count"))
        .limit(MAX_INLINE_ROWS)
        .drop("count")
    )


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.withColumn("_hot_key", F.struct(*keys)).join(
        F.broadcast(hot_keys), "_hot_key", "left"
    )


def _fits_broadcast_threshold(spark: SparkSession, files: Sequence[str]) -> bool:
    """Return whether the total file size is within the session's broadcast threshold. False if that is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold.strip().lower()).groups()
    max_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    return all(
        total <= max_bytes
        for total in accumulate(
            (get_file_size(spark, file) for file in files), initial=0
        )
    )


def _hash_salt(*columns: Column | str) -> Column:
    return F.when(
        F.expr("_salts > 1"), F.pmod(F.xxhash64(*columns), "_salts")
    ).otherwise(0)


def _explode_salts() -> Column:
    return F.expr("explode(sequence(0L, nvl(_salts, 1) - 1))")
