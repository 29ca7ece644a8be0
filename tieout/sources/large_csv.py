"""Parallel reader for multiline CSV files that are too large for one task.

Spark reads a multiline CSV file in a single task, since a split cannot tell whether it starts inside quotes. This
module reads the file in splits as plain text and evaluates each line for both initial states: does it end inside quotes
if it starts outside them, and if it starts inside? Each line therefore preserves, toggles or unconditionally sets the
quote state. The actual state is the last one set, adjusted by the parity of the toggles since then, which takes only a
running sum over a few bytes per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.operators.ordering import MAX_ROWS_PER_RANGE, OrderedGroups
from tieout.scratch import materialize, materialize_with_count, release
from tieout.sources.file_order import with_row_number, file_position_columns

# Files up to this size use Spark's built-in reader, which needs one pass whereas reading in splits needs several.
MAX_WHOLE_FILE_BYTES = 1024**3

# A field is quoted only if its first character is a quote. Inside it, a doubled quote is an escaped quote.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_LINE_KEYS = ["file", "line_no"]


def is_small_file(whole_bytes: int) -> Column:
    """Return a file size predicate that Spark applies to the file listing, so larger files are never opened."""
    return F.col("_metadata.file_size") <= whole_bytes


def read_large_records(
    spark: SparkSession,
    path: str,
    whole_bytes: int,
    stretch_rows: int = MAX_ROWS_PER_RANGE,
    **options: str,
) -> DataFrame | None:
    """Read raw records, including headers, from files over `whole_bytes` at `path`. Return None if there are none.

    Each row has the `record`, its `file`, its starting `line_no` and any partition columns. Lines are split on LF, and
    a preceding CR stays in the record. Empty lines are skipped. If a quote is never closed, the lines from the start of
    its record onward are left unmerged, so that the rest of the file does not become a single record.
    """
    text_df = spark.read.text(path, lineSep="\n", **options).filter(
        ~is_small_file(whole_bytes)
    )
    if text_df.isEmpty():
        return None
    partition_cols = text_df.columns[1:]
    line = F.col("value")
    flagged_df = text_df.select(
        *partition_cols,
        *file_position_columns(),
        line.alias("record"),
        (line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (
            ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)
        ).alias("stays"),
    )
    materialized_df, open_quote_count = materialize_with_count(flagged_df, "opens")
    lines = with_row_number(materialized_df, "line_no")
    records = lines.select(*partition_cols, *_LINE_KEYS, "record")
    if open_quote_count:
        records = materialize(
            _joined(records, _find_multiline_records(lines, stretch_rows))
        )
        release(materialized_df)
    return records.filter(~F.col("record").isin("", "\r"))


def _find_multiline_records(lines: DataFrame, stretch_rows: int) -> DataFrame:
    """Map each line of a multiline record to the record's `first` line number, without shuffling the text."""
    # Most quoted lines end outside quotes from either state, so only the first of a consecutive run can change it.
    is_relevant = F.col("opens") | F.lag("opens", 1, True).over(
        Window.partitionBy("split", "file").orderBy("line_no")
    )
    transitions = (
        lines.filter("opens OR NOT stays")
        .withColumn("matters", is_relevant)
        .filter("matters")
    )
    transitions = materialize(
        transitions.selectExpr(
            *_LINE_KEYS, "opens", "stays", "int(opens != stays) AS flip"
        )
    )
    starts_in_quotes = F.expr("(nvl(last_set, 0) + flips - flip) % 2 = 1")
    quote_states = (
        OrderedGroups(transitions, ["file"], ["line_no"], stretch_rows)
        .running_sum("flips", F.col("flip"))
        .previous("last_set", F.expr("if(flip = 0, int(opens) + flips, NULL)"))
        .previous("first", F.when(~starts_in_quotes & F.col("opens"), F.col("line_no")))
    )
    closing_lines = quote_states.rows.filter(starts_in_quotes & ~F.col("stays"))
    return materialize(
        closing_lines.selectExpr(
            "file", "first", "explode(sequence(first, line_no)) AS line_no"
        )
    )


def _joined(lines: DataFrame, spans: DataFrame) -> DataFrame:
    keys = [name for name in lines.columns if name not in ("line_no", "record")]
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "record")))["record"], "\n"
    ).alias("record")
    merged_df = (
        lines.join(spans, _LINE_KEYS)
        .groupBy(*keys, "first")
        .agg(record)
        .withColumnRenamed("first", "line_no")
    )
    return lines.join(spans, _LINE_KEYS, "anti").unionByName(merged_df)
