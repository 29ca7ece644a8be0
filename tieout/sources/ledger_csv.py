"""Read a ledger from CSV files with a common header, using Spark's built-in CSV parser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.functions.money import MONEY, bounded_money_type, count_decimal_places
from tieout.functions.text import require_parsed
from tieout.operators.date_formats import infer_format, with_parsed_dates
from tieout.operators.ledgers import ROW_ID, require_columns
from tieout.operators.ordering import OrderedGroups
from tieout.scratch import materialize, release
from tieout.sources.file_order import (
    POSITION_COLUMNS,
    with_row_number,
    with_line_position,
    file_position_columns,
)
from tieout.sources.large_csv import (
    MAX_WHOLE_FILE_BYTES,
    is_small_file,
    read_large_records,
)
from tieout.sources.uploads import (
    HEADER_NAMES,
    REQUIRED_HEADER,
    extra_fields,
    null_if_missing,
)


def read_ledger_csv(
    spark: SparkSession,
    path: str,
    side: str,
    date_format: str | None = None,
    account_id: int = 0,
    line_breaks_in_fields: bool = True,
    money: str | None = None,
    extra: bool = False,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the file or directory at `path` as the bank or register ledger, numbering rows in file order.

    `account_id` is the default for files without that column. `date_format` and the amount type `money` are inferred
    from all rows unless specified; a format that includes hours yields timestamps. An unparseable date or amount
    raises an error. Files over `whole_bytes` are read in parallel splits and must have LF or CRLF line endings;
    this is faster if `line_breaks_in_fields` can be set to False. If `extra` is set, a column of that name holds the
    file's remaining fields (see `extra_fields`).
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=line_breaks_in_fields,
    )
    require_columns(raw_df, REQUIRED_HEADER, path)
    large_df = (
        read_large_records(spark, path, whole_bytes) if line_breaks_in_fields else None
    )
    if large_df is None:
        records = _select_fields_with_position(raw_df)
    else:
        records = _select_fields_with_position(
            raw_df.filter(is_small_file(whole_bytes))
        ).union(_parse_raw_records(large_df, path, raw_df.columns))
    source_cols = {
        name: F.col("fields")[index] for index, name in enumerate(raw_df.columns)
    }
    exprs = {
        name: null_if_missing(source_cols[header])
        for name, header in HEADER_NAMES.items()
        if header in source_cols
    }
    if "balance" in exprs:
        exprs["balance"] = exprs["balance"].try_cast(MONEY)
    if extra:
        exprs["extra"] = extra_fields(F.lit(raw_df.columns), F.col("fields"))
    account_col = (
        source_cols.get("account_id", F.lit(account_id))
        .cast("bigint")
        .alias("account_id")
    )
    staged_df = records.select(
        account_col,
        *(expr.alias(name) for name, expr in exprs.items()),
        *POSITION_COLUMNS,
    )
    scale_stats = Observation()
    staged_df = materialize(
        staged_df.observe(
            scale_stats, F.max(count_decimal_places(F.col("amount"))).alias("decimals")
        )
    )
    amount = F.col("amount").try_cast(
        money or bounded_money_type(scale_stats.get["decimals"] or 0)
    )
    df = with_row_number(staged_df, "position", per=())
    if "account_id" in source_cols:
        df = (
            OrderedGroups(df.drop(*POSITION_COLUMNS), ["account_id"], ["position"])
            .numbered(ROW_ID[side])
            .rows
        )
    else:
        df = df.drop(*POSITION_COLUMNS).withColumn(ROW_ID[side], F.col("position"))
    df = with_parsed_dates(
        df.drop("position"),
        path,
        date_format or infer_format(staged_df, F.col("txn_date"), path),
    )
    ledger = materialize(
        df.withColumn(
            "amount", require_parsed(F.col("amount"), amount, f"amount in {path}")
        )
    )
    release(staged_df)
    return ledger


def _select_fields_with_position(raw_df: DataFrame) -> DataFrame:
    """Select each row from Spark's CSV reader as a `fields` array along with its `POSITION_COLUMNS`."""
    fields = (
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in raw_df.columns
    )
    return raw_df.select(F.array(*fields).alias("fields"), *file_position_columns())


def _parse_raw_records(
    records: DataFrame, path: str, columns: Sequence[str]
) -> DataFrame:
    """Parse raw records from large files into `fields` and `POSITION_COLUMNS`, validating and dropping headers."""
    header_df = records.sparkSession.read.csv(
        path, header=True, escape='"', multiLine=True, recursiveFileLookup=True
    )
    # Normalize line breaks inside the fields of a CRLF file to LF, as Spark's reader does.
    raw_record = F.col("record")
    record = F.when(
        raw_record.endswith("\r"), F.regexp_replace(raw_record, r"\r(?=\n|\z)", "")
    ).otherwise(raw_record)
    parsed = F.from_csv(record, header_df.schema.toDDL(), {"escape": '"'})
    join_keys = ["file", "line_no"]
    first_lines = materialize(
        records.groupBy("file").agg(F.min("line_no").alias("line_no"))
    )
    name_matches = F.array(
        *(F.lower(parsed[name]).eqNullSafe(name.lower()) for name in header_df.columns)
    )
    if (
        mismatch := materialize(records.join(first_lines, join_keys, "semi"))
        .filter(F.array_contains(name_matches, False))
        .first()
    ):
        raise ValueError(
            f"{mismatch.file} has another header than {','.join(header_df.columns)}"
        )
    fields = (
        (
            F.col("parsed")[name]
            if name in header_df.columns
            else F.col(name).cast("string")
        )
        for name in columns
    )
    data_rows = with_line_position(
        records.join(first_lines, join_keys, "anti")
    ).withColumn("parsed", parsed)
    return data_rows.select(F.array(*fields).alias("fields"), *POSITION_COLUMNS)
