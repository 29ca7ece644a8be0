"""Parsing and arithmetic for transaction dates, which may be dates or timestamps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
DATE_FORMAT = "yyyy-MM-dd"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Regex fragment for each date format token, including the brackets that delimit an optional section.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Z][a-z]{2}",
    **dict.fromkeys(("yy", "MM", "dd", "HH", "hh", "mm", "ss"), "[0-9]{2}"),
    **dict.fromkeys("MdHh", "[0-9]{1,2}"),
    "SSSSSS": "[0-9]{1,6}",
    "a": "[AP]M",
    "[": "(?:",
    "]": ")?",
}

# A register entry normally clears the bank within this many days.
CLEARING_DAYS = 5

# The optimizer constant-folds the type check, leaving a single multiplication for date columns.
_CLOCK_MICROS = f"""if(
    typeof({{0}}) = 'date',
    unix_date(CAST({{0}} AS DATE)) * {DAY_MICROS},
    timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', CAST({{0}} AS TIMESTAMP_NTZ)))"""


def parse_day(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, returning null for any other input."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse a valid date that exactly matches `date_format`, or return null. Unlike in Spark, case and spaces matter."""

    def token_to_regex(token: re.Match) -> str:
        if token[0].isalpha() and token[0] not in _FORMAT_TOKEN_PATTERNS:
            raise ValueError(f"the field {token[0]} of {date_format} is not supported")
        return _FORMAT_TOKEN_PATTERNS.get(token[0], re.escape(token[0].strip("'")))

    pattern = re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, date_format)
    return F.when(text.rlike(rf"\A{pattern}\z"), F.try_to_date(text, date_format))


def parse_date_or_timestamp(text: Column, date_format: str) -> Column:
    """Parse `text` as a `timestamp_ntz` if `date_format` has an hour field, otherwise as a date."""
    if re.search("[HhKk]", re.sub("'[^']*'", "", date_format)):
        return F.to_timestamp_ntz(text, F.lit(date_format))
    return F.try_to_date(text, date_format)


def to_epoch_days(date_col: Column) -> Column:
    return F.unix_date(date_col.cast("date"))


def wall_clock_micros(column: str) -> Column:
    """Return wall-clock microseconds since the epoch, so that daylight saving time never affects a lag."""
    return F.expr(_CLOCK_MICROS.format(column))


def micros_to_days(micros: Column) -> Column:
    return F.floor(micros / DAY_MICROS).cast("int")


def lag_days(
    bank_date_col: str = "date_bank", register_date_col: str = "date_check"
) -> Column:
    """Return the signed number of days from register date to bank date, rounded down, or null if either is null."""
    return micros_to_days(
        wall_clock_micros(bank_date_col) - wall_clock_micros(register_date_col)
    )


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col.cast("date"), "month")
