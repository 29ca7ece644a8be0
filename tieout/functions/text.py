"""Normalization of descriptions and transaction IDs. Tokens consist of ASCII letters and digits only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[A-Za-z]+|[0-9]+"


def filled(description: Column) -> Column:
    """Replace a null description with an empty string for scoring."""
    return F.coalesce(description, F.lit(""))


def require_parsed(text: Column, parsed: Column, label: str) -> Column:
    """Return `parsed`, raising an error if a non-null `text` failed to parse. A null `text` gives null."""
    return F.when(
        text.isNotNull(),
        F.coalesce(
            parsed, F.raise_error(F.concat(F.lit(f"unreadable {label}: "), text))
        ),
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(description: Column) -> Column:
    """Split a description into lowercase alphabetic and numeric tokens, e.g. `REF12` into `ref` and `12`."""
    return F.regexp_extract_all(
        ascii_lower(filled(description)), F.lit(WORD_PATTERN), 0
    )


def mask_digits(description: Column) -> Column:
    """Replace digits with spaces to mask store, check and receipt numbers."""
    return F.regexp_replace(description, "[0-9]", " ")


def normalize_description(description: Column) -> Column:
    """Return the alphabetic tokens of a description, lowercased and joined by single spaces."""
    return ascii_lower(F.trim(F.regexp_replace(filled(description), "[^A-Za-z]+", " ")))


def spelling(description: Column) -> Column:
    """Remove everything but letters from a description and lowercase the result."""
    return ascii_lower(F.regexp_replace(filled(description), "[^A-Za-z]+", ""))


def id_suffix(transaction_id: Column) -> Column:
    """Strip the one-letter ledger prefix from an ID. The result is a string, so `B007` and `R7` differ."""
    return F.substr(transaction_id, F.lit(2))


def ids_match(bank_id: Column, register_id: Column) -> Column:
    """Check whether two transaction IDs share a suffix, which marks a ground-truth match. False if either is null."""
    return F.coalesce(id_suffix(bank_id) == id_suffix(register_id), F.lit(False))
