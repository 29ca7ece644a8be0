"""User-facing outputs: the audit report, the review table and review table lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import lag_days
from tieout.functions.display import (
    confidence_text,
    format_money,
    relabel,
    transaction_label,
)
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import (
    DETAIL_COLUMNS,
    ID,
    SHARED_COLUMNS,
    SIDE_SPECIFIC_COLUMNS,
    REGISTER,
    Ledgers,
    as_half_pairs,
    row_key,
    with_side_column_names,
    side_column_names,
    exclude_paired_rows,
)
from tieout.operators.ordering import OrderedGroups
from tieout.operators.reconciliation import (
    BANK_ANOMALY,
    REGISTER_ANOMALY,
    SCORED,
    SEED,
    Reconciliation,
    anomaly_phase,
    with_phase,
)
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

# The match_type label for each phase in the audit report and in the review table.
AUDIT_LABELS = {
    SEED: "Phase 1: Deterministic (Unique Amount)",
    SCORED: "Phase 2: ML Semantic Match",
    BANK_ANOMALY: "UNMATCHED ANOMALY (Bank Statement)",
    REGISTER_ANOMALY: "UNMATCHED ANOMALY (Check Register)",
}
REVIEW_LABELS = {SEED: "Phase 1: Deterministic", SCORED: "Phase 2: ML Semantic"}

# The audit report columns, in display order.
REPORT_COLUMNS = (
    "match_type",
    "confidence_score",
    "date_bank",
    "date_check",
    "amount",
    "amount_bank",
    "amount_check",
    "description_bank",
    "description_check",
    "transaction_id_bank",
    "transaction_id_check",
)

PAIR_TEXTS = (
    "transaction_id_bank",
    "transaction_id_check",
    "date_bank",
    "date_check",
    "description_bank",
    "description_check",
)
PAIR_COLUMNS = (*PAIR_TEXTS, "amount_bank", "amount_check")
SEED_EXTRAS = ("type_bank", "type_check", "balance", "category", "notes")

PHASE_COUNTS = {
    SEED: "seeds",
    SCORED: "scored_matches",
    BANK_ANOMALY: "bank_anomalies",
    REGISTER_ANOMALY: "register_anomalies",
}


def with_match_type(rows: DataFrame) -> DataFrame:
    """Replace `phase` with the audit report's `match_type`, preserving the column position."""
    return rows.withColumn(
        "phase", relabel(F.col("phase"), AUDIT_LABELS)
    ).withColumnRenamed("phase", "match_type")


def build_report_rows(run: Reconciliation) -> DataFrame:
    """Return all matches and anomalies with the run's columns. Seeds report their amount only in `amount`."""
    return _combine_report_rows(run.matched_rows, _anomaly_rows(run))


def build_detailed_rows(run: Reconciliation) -> DataFrame:
    """Like `build_report_rows`, but include all `DETAIL_COLUMNS`.

    If the run passes those columns through, only residual rows are joined.
    """
    scope, residual = run.scope, run.detailed_residual
    seeds = run.ledgers.attach(run.seed_rows, *DETAIL_COLUMNS)
    scored = run.ledgers.attach(run.scored_rows, *SHARED_COLUMNS)
    scored = Ledgers.from_stacked(residual, scope).with_both(
        scored, SIDE_SPECIFIC_COLUMNS
    )
    anomalies = as_half_pairs(
        exclude_paired_rows(residual, run.scored, scope),
        [*scope, *SIDE_SPECIFIC_COLUMNS],
    )
    matches = union_by_name(with_phase(seeds, SEED), with_phase(scored, SCORED))
    return _combine_report_rows(matches, anomalies.withColumn("phase", anomaly_phase()))


def audit_report(run: Reconciliation, *additional_cols: str) -> DataFrame:
    """Return row ids and `REPORT_COLUMNS`, with each bank row exactly once and each register row at least once.

    Ledger columns in `additional_cols` are appended. Pass `"extra"` to include the ledgers' custom columns as
    `extra_bank` and `extra_check`.
    """
    report = run.ledgers.attach(build_report_rows(run), ID).select(
        *run.scope, "line_id", "entry_id", *REPORT_COLUMNS
    )
    return run.ledgers.attach(report, *additional_cols)


def outcomes_with_timestamps(run: Reconciliation) -> DataFrame:
    """Return all matches and anomalies with their bank and register timestamps and the lag in whole days."""
    timestamp_cols = (
        F.col(f"date_{side}").cast("timestamp_ntz").alias(f"time_{side}")
        for side in ("bank", "check")
    )
    id_cols = [*run.scope, "line_id", "entry_id"]
    return build_report_rows(run).select(
        *id_cols,
        "match_type",
        "confidence_score",
        *timestamp_cols,
        lag_days().alias("lag_days"),
    )


def number_report(report: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace the row ids with a `position` within each scope, sorted by section and then by file order."""
    section = F.array_position(F.lit(list(AUDIT_LABELS.values())), F.col("match_type"))
    with_sort_keys = report.withColumns(
        {"section": section, "row_id": F.coalesce("line_id", "entry_id")}
    )
    numbered = OrderedGroups(with_sort_keys, scope, ["section", "row_id"]).numbered(
        "position"
    )
    return numbered.rows.select(*scope, "position", *REPORT_COLUMNS)


def sample_report(
    report: DataFrame, scope: Sequence[str], one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Sample 1/`one_in_n` of the rows, rounded up, stratified by scope and `match_type`, and add a sampling `weight`.

    Rows are selected in order of a hash of their ids, so the sample does not depend on the physical data layout.
    """
    stratum_keys = [*scope, "match_type"]
    rows = report.select(*stratum_keys, "line_id", "entry_id")
    rows = materialize(rows.withColumn("lot", F.xxhash64(F.lit(seed), *rows.columns)))
    rows_with_counts = join_lookup(
        rows,
        rows.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_rows")),
        stratum_keys,
    )
    sample_size = F.ceil(F.col("stratum_rows") / one_in_n)
    return (
        OrderedGroups(rows_with_counts, stratum_keys, ["lot", "line_id", "entry_id"])
        .numbered("draw_no")
        .rows.filter(F.col("draw_no") <= sample_size)
        .select(*stratum_keys, "draw_no", "line_id", "entry_id", "stratum_rows")
        .withColumn("weight", F.col("stratum_rows") / sample_size)
    )


def count_phases(run: Reconciliation) -> DataFrame:
    """Count input rows, matches by phase and anomalies by side for each scope."""
    counts = (
        union_by_name(
            run.outcomes, with_phase(run.ledgers.register.select(*run.scope), REGISTER)
        )
        .groupBy(*run.scope)
        .agg(
            F.count("line_id").alias("bank_rows"),
            F.count_if(F.col("phase") == REGISTER).alias("register_rows"),
            *(
                F.count_if(F.col("phase") == phase).alias(name)
                for phase, name in PHASE_COUNTS.items()
            ),
        )
    )
    return counts.select(
        *run.scope,
        "bank_rows",
        "register_rows",
        "seeds",
        "scored_matches",
        (F.col("seeds") + F.col("scored_matches")).alias("total_matches"),
        "bank_anomalies",
        "register_anomalies",
    )


def build_review_rows(run: Reconciliation) -> DataFrame:
    """Return all matches in review table format, limited to the columns that the run passes through."""
    return _with_review_columns(run.matched_rows)


def review_table(run: Reconciliation) -> DataFrame:
    """Return all matches with columns from both ledgers. Optional ledger columns are populated only for seeds."""
    seeds = run.ledgers.attach(run.seed_rows, *DETAIL_COLUMNS)
    scored = run.ledgers.attach(run.scored_rows, ID)
    return _with_review_columns(
        union_by_name(with_phase(seeds, SEED), with_phase(scored, SCORED))
    ).select(
        *run.scope,
        "line_id",
        "entry_id",
        "match_type",
        "confidence_score",
        "text_score",
        *PAIR_COLUMNS,
        "amount",
        "lag_days",
        *(
            F.when(F.col("phase") == SEED, F.col(name)).alias(name)
            for name in SEED_EXTRAS
        ),
    )


def first_matches(run: Reconciliation) -> DataFrame:
    """Return each matched register row's first match by `line_id`, which may not have the highest confidence.

    Seeds are one-to-one, so they need no deduplication.
    """
    return _with_review_columns(
        union_by_name(
            with_phase(run.seed_rows, SEED),
            with_phase(_first_match_per_entry(run.scored_rows, run.scope), SCORED),
        )
    )


def label_register(register: DataFrame) -> DataFrame:
    label = transaction_label(
        F.col("transaction_id"), F.col("description"), F.col("amount")
    )
    return register.withColumn("label", label)


def entry_outcomes(run: Reconciliation) -> DataFrame:
    """Return every register row with an `is_anomaly` flag and its first match, with numbers formatted for display."""
    return _with_display_columns(
        union_by_name(
            first_matches(run), _anomaly_rows(run).filter(F.col("side") == REGISTER)
        )
    )


def inspect_run(run: Reconciliation) -> DataFrame:
    """Return every register row with a display label and either its first match or an anomaly flag."""
    return _select_inspection_columns(
        run.ledgers.attach(entry_outcomes(run), ID), run.scope
    )


def inspect_register(
    register: DataFrame, review: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Like `inspect_run`, but look up the given register rows in a stored `review` table instead of rematching."""
    entry_matches = _first_match_per_entry(review, scope).drop(
        *side_column_names(REGISTER).values()
    )
    entries = with_side_column_names(register, REGISTER).join(
        entry_matches, row_key("entry_id", scope), "left"
    )
    return _select_inspection_columns(_with_display_columns(entries), scope)


def look_up_requests(
    requests: DataFrame, register: DataFrame, review: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the `status`, `hit_count` and first match for each requested register `transaction_id`."""
    keys = [*scope, "transaction_id"]
    match_cols = [
        "entry_id",
        "line_id",
        "match_type",
        "confidence_score",
        "transaction_id_bank",
        "amount_bank",
    ]
    matches = review.select(
        *scope, F.col("transaction_id_check").alias("transaction_id"), *match_cols
    )
    lookup_results = (
        union_by_name(matches, register.select(*keys))
        .transform(join_lookup, requests.select(*keys).distinct(), keys, "semi")
        .groupBy(*keys)
        .agg(
            F.count("line_id").alias("hits"),
            F.min_by(F.struct(*match_cols), _review_order()).alias("first"),
        )
    )
    status = (
        F.when(F.col("hits") > 0, "matched")
        .when(F.col("hits") == 0, "unmatched")
        .otherwise("unknown_id")
    )
    return join_lookup(requests, materialize(lookup_results), keys, "left").select(
        "request_id",
        *keys,
        status.alias("status"),
        F.nvl(F.col("hits"), F.lit(0)).alias("hit_count"),
        "first.*",
    )


def _combine_report_rows(matches: DataFrame, anomalies: DataFrame) -> DataFrame:
    amount_cols = {
        name: F.when(F.col("phase") != SEED, F.col(name))
        for name in ("amount_bank", "amount_check")
    }
    return with_match_type(union_by_name(matches.withColumns(amount_cols), anomalies))


def _anomaly_rows(run: Reconciliation) -> DataFrame:
    return as_half_pairs(run.anomalies, run.scope).withColumn("phase", anomaly_phase())


def _with_review_columns(matches: DataFrame) -> DataFrame:
    """Add the review table's `match_type` and set `confidence_score` to 1.0 for seeds."""
    confidence = F.when(F.col("phase") == SEED, 1.0).otherwise(
        F.col("confidence_score")
    )
    return matches.withColumns(
        {
            "match_type": relabel(F.col("phase"), REVIEW_LABELS),
            "confidence_score": confidence,
        }
    )


def _first_match_per_entry(matches: DataFrame, scope: Sequence[str]) -> DataFrame:
    return first_n_per_key(matches, row_key("entry_id", scope), ["line_id"])


def _with_display_columns(entries: DataFrame) -> DataFrame:
    is_matched = F.col("line_id").isNotNull()
    return entries.withColumns(
        {
            "is_anomaly": ~is_matched,
            "confidence_text": confidence_text(F.col("confidence_score")),
            "bank_amount_text": F.when(is_matched, format_money(F.col("amount_bank"))),
        }
    )


def _select_inspection_columns(entries: DataFrame, scope: Sequence[str]) -> DataFrame:
    label = transaction_label(
        F.col("transaction_id_check"), F.col("description_check"), F.col("amount_check")
    )
    return entries.select(
        "entry_id",
        *scope,
        label.alias("label"),
        "date_check",
        "is_anomaly",
        "line_id",
        "match_type",
        "confidence_score",
        "confidence_text",
        "bank_amount_text",
        "transaction_id_bank",
        "date_bank",
        "description_bank",
    )


def _review_order() -> Column:
    """Seeds before scored matches, each in file order; null for a row that is no match."""
    return F.when(
        F.col("line_id").isNotNull(),
        F.struct(F.col("match_type") != REVIEW_LABELS[SEED], "line_id"),
    )
