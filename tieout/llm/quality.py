"""Document quality filtering with a ledger of rule failure bitmasks, using only Spark SQL functions.

Texts are scanned once: `build_quality_ledger` stores each document's metrics and sets one bit per failed rule. A policy
is a mask over those bits, so applying another policy version or running rule ablations never rescans the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.rows import doc_key, pack_rows, unpack_rows, text_or_empty
from tieout.llm.words import WORD_PATTERN, word_ngrams, word_count, extract_words
from tieout.operators.frames import count_of
from tieout.scratch import materialize
from tieout.sources.tables import save_table

REPEAT_WINDOW = 3

# Failure condition of each rule over the metrics. Append only: a rule's index is its bit position in stored ledgers.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown)}"
            )

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))

    def keeps(self) -> Column:
        """Return a predicate for ledger rows that pass all of the policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask) == 0


BASE = Policy("v1-base", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "v2-standard",
    (
        *BASE.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
PROSE_ONLY = Policy("v3-prose", (*STANDARD.rules, "bullet_list", "unfinished_lines"))
POLICIES = (BASE, STANDARD, PROSE_ONLY)


def rule_bit(rule: str) -> int:
    """Return the rule's bit flag in `failed_bits`."""
    return 1 << list(RULES).index(rule)


def build_quality_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store and return one row per document with doc_id, doc_key, quality metrics and `failed_bits`.

    Words are delimited by ASCII whitespace, lengths are in code points, and lines without words are ignored. A text
    without words has all-zero metrics and fails only `too_short`. If `path` is omitted, the ledger is kept for the
    lifetime of the application.
    """
    failed_bits = sum(
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    ledger = _compute_metrics(docs).withColumn("failed_bits", failed_bits.cast("long"))
    return save_table(ledger, path) if path else materialize(ledger)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add columns for the policy version (`policy`), pass flag (`kept`) and failed rules (`reasons`)."""
    failed_rules = (
        F.when(F.col("failed_bits").bitwiseAND(rule_bit(rule)) != 0, rule)
        for rule in policy.rules
    )
    result_cols = {
        "policy": F.lit(policy.version),
        "kept": policy.keeps(),
        "reasons": F.concat_ws(",", *failed_rules),
    }
    return ledger.withColumns(result_cols)


def filter_by_policy(
    docs: DataFrame, ledger: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return the rows of `docs` whose ledger entries pass the policy."""
    return unpack_rows(
        pack_rows(docs, doc_key()).join(
            ledger.filter(policy.keeps()), "doc_key", "semi"
        )
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact on each policy as document and word counts. An empty ledger yields no rows.

    `failing` counts documents that fail the rule and `kept` those that pass the policy. `decided` counts those whose
    outcome would change if the rule were toggled: disabled where it is `enforced`, and enabled where it is not.
    """
    bitmask_counts = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        F.struct(*map(F.lit, (policy.version, rule, policy.mask, rule_bit(rule))))
        for policy in policies
        for rule in RULES
    ]
    conditions = {
        "failing": "failed_bits & bit != 0",
        "kept": "failed_bits & mask = 0",
        "decided": "failed_bits & (mask | bit) = bit",
    }
    agg_exprs = [
        count_of(F.when(F.expr(condition), F.col(unit))).alias(f"{name}_{unit}")
        for name, condition in conditions.items()
        for unit in ("docs", "words")
    ]
    exploded = bitmask_counts.select(
        "*",
        F.inline(F.array(*policy_rule_pairs)).alias("policy", "rule", "mask", "bit"),
    )
    return exploded.groupBy(
        "policy", "rule", F.expr("mask & bit != 0").alias("enforced")
    ).agg(*agg_exprs)


def _compute_metrics(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(doc_key(), text_or_empty().alias("text")).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    word_chars = F.length(F.concat_ws("", words))
    metrics = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": word_count(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_letters": word_chars - word_count(text, r"[^\p{L}\s\p{M}]"),
        "n_capitals": word_count(text, r"\p{Lu}"),
        "n_bullet_lines": _count_lines_with(1, "-*•‣◦"),
        "n_finished_lines": _count_lines_with(-1, ".!?\"'”»。"),
    }
    return tokenized.withColumn("windows", _sorted_windows(words)).select(
        "doc_key.doc_id",
        "doc_key",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )


def _count_lines_with(position: int, characters: str) -> Column:
    """Count trimmed lines that start (`position` 1) or end (`position` -1) with one of `characters`."""
    whitespace = F.lit(" \t\r")
    return F.size(
        F.filter(
            "lines",
            lambda line: F.substring(F.btrim(line, whitespace), position, 1).isin(
                *characters
            ),
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return n-grams as (window, start) structs, sorted so duplicates are adjacent. Extra starts have a null window."""
    starts = F.sequence(F.lit(0), F.size(words))
    return F.sort_array(
        F.arrays_zip(
            word_ngrams(words, REPEAT_WINDOW).alias("window"), starts.alias("start")
        )
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count words covered by a duplicate n-gram by comparing adjacent entries of the sorted `ngrams`."""

    def get_duplicate_positions(current: Column, following: Column) -> Column:
        positions = (
            entry["start"] + offset
            for entry in (current, following)
            for offset in range(REPEAT_WINDOW)
        )
        return F.when(current["window"] == following["window"], F.array(*positions))

    duplicate_positions = F.zip_with(
        ngrams, F.slice(ngrams, 2, F.size(ngrams)), get_duplicate_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(duplicate_positions))))
