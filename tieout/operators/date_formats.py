"""Date format inference for string columns, by a vote across all rows.

A single value such as `03/09/2025` cannot distinguish month from day, and a file's first rows may not either. Every row
therefore votes for each format that parses it. Votes are partially aggregated, so one large file costs no more than
many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import (
    DATE_FORMAT,
    parse_date_or_timestamp,
    parse_date_strict,
)
from tieout.functions.text import require_parsed
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

# Common date formats in exports, in order of preference.
EXPORT_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd MMM yyyy")

# The broader set for a whole ledger: dates with or without leading zeros, and an optional 12- or 24-hour time.
_DATE_PATTERNS = (
    *("yyyy-M-d", "yyyy/M/d", "yyyyMMdd"),
    *("M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy", "d.M.yyyy"),
    *("M/d/yy", "d/M/yy", "d.M.yy"),
    *("d MMM yyyy", "d-MMM-yyyy", "MMM d, yyyy"),
)
_TIME_PATTERNS = ("", "[['T'][ ]H:mm[:ss[.SSSSSS]]]", "[ h:mm[:ss] a]")
LEDGER_FORMATS = tuple(
    date + time for date in _DATE_PATTERNS for time in _TIME_PATTERNS
)


class AmbiguousDatesError(ValueError):
    """Raised when two formats parse a ledger's dates equally well but produce different dates."""


def vote_on_formats(
    df: DataFrame, keys: Sequence[str], formats: Sequence[str], votes: Column
) -> DataFrame:
    """Return, per key, the `date_format` with the most `votes` from rows whose `date_text` it parses.

    Ties go to the first listed format and are flagged `ambiguous`. `rival` is the first tied format that parses some
    value as a different date. Keys with no parseable values are omitted.
    """
    parsed_dates = F.array(
        *(parse_date_strict(F.col("date_text"), date_format) for date_format in formats)
    )
    vote_counts = (
        df.select(
            *keys,
            "date_text",
            votes.alias("votes"),
            F.posexplode(parsed_dates).alias("place", "day"),
        )
        .filter(F.col("day").isNotNull())
        .groupBy(*keys, "place")
        .agg(
            (-F.sum("votes")).alias("rank"),
            F.sum(F.hash("date_text", "day").cast("decimal(10)")).alias("reading"),
        )
    )
    candidate = F.struct(
        "rank",
        "place",
        "reading",
        F.lit(list(formats))[F.col("place")].alias("date_format"),
    )
    best = F.col("ranked")[0]
    tied = F.filter("ranked", lambda x: x["rank"] == best["rank"])
    conflicting = F.filter(tied, lambda x: x["reading"] != best["reading"])
    return (
        vote_counts.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(candidate)).alias("ranked"))
        .filter(F.size("ranked") > 0)
        .select(
            *keys,
            best["date_format"].alias("date_format"),
            (F.size(tied) > 1).alias("ambiguous"),
            F.get(conflicting, 0)["date_format"].alias("rival"),
        )
    )


def with_inferred_dates(
    df: DataFrame, keys: Sequence[str], formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Parse `date_text` using a format inferred per file. `keys` identify the file and must not be null.

    Adds the file's `date_format`, an `ambiguous` flag, and `txn_date`, which is null for unparseable values.
    Parsing never fails a file, and files are handled independently.
    """
    file_formats = materialize(
        vote_on_formats(df, keys, formats, F.lit(1)).drop("rival")
    )
    txn_date = F.coalesce(
        *(
            F.when(
                F.col("date_format") == fmt, parse_date_strict(F.col("date_text"), fmt)
            )
            for fmt in formats
        )
    )
    return (
        join_lookup(df, file_formats, keys, "left")
        .fillna({"ambiguous": False})
        .withColumn("txn_date", txn_date)
    )


def infer_format(
    ledger: DataFrame,
    date_text: Column,
    source_name: str,
    formats: Sequence[str] = LEDGER_FORMATS,
) -> str:
    """Infer the date format of a whole ledger. Raises `AmbiguousDatesError` if tied formats produce different dates."""
    value_counts = ledger.groupBy(date_text.alias("date_text")).count()
    result = vote_on_formats(value_counts, [], formats, F.col("count")).first()
    if result and result.rival:
        raise AmbiguousDatesError(
            f"the dates in {source_name} read as {result.date_format} and just as well as {result.rival}; state their format"
        )
    return result.date_format if result else DATE_FORMAT


def with_parsed_dates(
    ledger: DataFrame, source_name: str, date_format: str | None = None
) -> DataFrame:
    """Parse the ledger's `txn_date` strings using `date_format`, which defaults to the result of `infer_format`.

    A format with hours produces timestamps without a time zone. An unparseable value fails the job with an error
    that quotes it.
    """
    date_text = ledger["txn_date"]
    parsed = parse_date_or_timestamp(
        date_text, date_format or infer_format(ledger, date_text, source_name)
    )
    return ledger.withColumn(
        "txn_date", require_parsed(date_text, parsed, f"date in {source_name}")
    )
