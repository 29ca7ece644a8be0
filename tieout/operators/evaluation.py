"""Evaluation of matches against ground truth: pairs whose transaction ids are equal after the first character.

Ids are used only for evaluation and never affect a confidence score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.display import format_percent
from tieout.functions.scores import safe_divide
from tieout.functions.text import id_suffix, ids_match
from tieout.operators.frames import count_of, union_by_name, sum_counts
from tieout.operators.ledgers import (
    BANK,
    ID,
    REGISTER,
    ROW_ID,
    Ledgers,
    on_side,
    row_key,
    with_side_column_names,
)
from tieout.operators.reconciliation import SCORED, SEED, Reconciliation
from tieout.operators.reports import AUDIT_LABELS, PHASE_COUNTS
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

ID_PAIR = ("transaction_id_bank", "transaction_id_check")
PAIR_COUNTS = ("expected", "proposed", "correct")
RATIOS = ("precision", "recall", "f1")

# Each variant of a run takes one bit of a bitmask stored as a long.
MAX_VARIANTS = 63


def with_numeric_id(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("numeric_id", id_suffix(F.col("transaction_id")))


def true_pairs(ledgers: Ledgers) -> DataFrame:
    """Return the ids of every pair of bank and register rows with the same `numeric_id`. Null ids never match."""
    bank, register = (
        with_side_column_names(
            with_numeric_id(
                ledger.select(*ledgers.scope, ROW_ID[side], "transaction_id")
            ),
            side,
        )
        for side, ledger in ((BANK, ledgers.bank), (REGISTER, ledgers.register))
    )
    return join_lookup(bank, register, [*ledgers.scope, "numeric_id"])


def true_id_pairs(ledgers: Ledgers) -> DataFrame:
    """Return the distinct true id pairs. Each side is deduplicated first so that repeated ids do not fan out the join."""
    keys = [*ledgers.scope, "numeric_id"]
    bank, register = (
        with_numeric_id(ledger)
        .select(*keys, F.col("transaction_id").alias(name))
        .distinct()
        for ledger, name in zip((ledgers.bank, ledgers.register), ID_PAIR)
    )
    return bank.join(register, keys)


def proposed_id_pairs(run: Reconciliation) -> DataFrame:
    """Return the id pair and `phase` of every seed and scored match."""
    return run.ledgers.attach(run.matched_rows, ID).select(
        *run.scope, *ID_PAIR, "phase"
    )


def compare_id_pairs(
    proposed: DataFrame, truth: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each distinct id pair from either input, with its `outcome` and `times_proposed`."""
    keys = [*scope, *ID_PAIR]
    pairs = union_by_name(
        proposed.select(*keys, F.lit(1).alias("times_proposed")),
        truth.select(*keys, F.lit(1).alias("true")),
    )
    outcome = (
        F.when(F.col("times_proposed") == 0, "missed")
        .when(F.col("true") == 0, "wrong")
        .otherwise("correct")
    )
    return sum_counts(pairs, keys, ["times_proposed", "true"]).select(
        *keys, outcome.alias("outcome"), "times_proposed"
    )


def evaluate_id_pairs(
    proposed: DataFrame, truth: DataFrame, bank: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute per-scope counts and metrics for the proposed id pairs against a ground truth table."""
    outcome = F.col("outcome")
    pairs = compare_id_pairs(proposed, truth, scope).select(
        *scope,
        _indicator(outcome != "missed", "proposed"),
        _indicator(outcome == "correct", "correct"),
    )
    return with_ratios(
        sum_counts(
            union_by_name(pairs, bank.select(*scope, F.lit(1).alias("expected"))),
            scope,
            PAIR_COUNTS,
        )
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add `precision`, `recall` and `f1`, computed from `PAIR_COUNTS`. Recall is measured against all bank rows."""
    return counts.withColumns(
        {name: safe_divide(*terms) for name, terms in _ratio_terms().items()}
    )


def with_ratio_texts(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            f"{name}_text": format_percent(*terms)
            for name, terms in _ratio_terms().items()
        }
    )


def summarize_report(report: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Summarize an audit report per scope: row counts by match type, `PAIR_COUNTS` and `RATIOS`."""
    is_matched = F.col("line_id").isNotNull() & F.col("entry_id").isNotNull()
    type_counts = (
        F.count_if(F.col("match_type") == AUDIT_LABELS[phase]).alias(name)
        for phase, name in PHASE_COUNTS.items()
    )
    counts = (
        report.groupBy(
            *scope,
            is_matched.alias("matched"),
            *(F.when(is_matched, F.col(id_)).alias(id_) for id_ in ID_PAIR),
        )
        .agg(*type_counts, F.count("line_id").alias("expected"))
        .groupBy(*scope)
        .agg(
            *(
                count_of(name).alias(name)
                for name in (*PHASE_COUNTS.values(), "expected")
            ),
            F.count_if("matched").alias("proposed"),
            F.count_if(is_true_pair()).alias("correct"),
        )
    )
    return with_ratios(counts)


def compute_run_metrics(run: Reconciliation) -> DataFrame:
    """Compute the `summarize_report` metrics except the anomaly counts, which avoids enumerating the anomalies."""
    scope = run.scope
    phase_columns = {phase: PHASE_COUNTS[phase] for phase in (SEED, SCORED)}
    proposals = (
        proposed_id_pairs(run)
        .groupBy(*scope, *ID_PAIR)
        .agg(
            *(
                F.count_if(F.col("phase") == phase).alias(name)
                for phase, name in phase_columns.items()
            )
        )
        .withColumns(
            {
                "expected": F.col("seeds"),
                "proposed": F.lit(1),
                "correct": is_true_pair().cast("int"),
            }
        )
    )
    unseeded = run.residual.select(*scope, _indicator(on_side(BANK), "expected"))
    return with_ratios(
        sum_counts(
            union_by_name(proposals, unseeded),
            scope,
            [*phase_columns.values(), *PAIR_COUNTS],
        )
    )


def roll_up_portfolio(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up per-account summaries by bank and account kind, by bank, and overall."""
    group_keys = ["bank_code", "account_kind"]
    count_columns = ["seeds", "scored_matches", *PAIR_COUNTS]
    level = F.when(F.grouping("bank_code") == 1, "all").when(
        F.grouping("account_kind") == 1, "bank"
    )
    totals = (
        summary.join(accounts.select("account_id", *group_keys), "account_id", "left")
        .rollup(*group_keys)
        .agg(
            level.otherwise("bank_kind").alias("group_level"),
            F.count("*").alias("account_count"),
            *(count_of(name).alias(name) for name in count_columns),
            F.avg("f1").alias("mean_account_f1"),
        )
    )
    return with_ratios(totals).select(
        "group_level",
        *group_keys,
        "account_count",
        *count_columns,
        *RATIOS,
        "mean_account_f1",
    )


def recall_by_category(run: Reconciliation) -> DataFrame:
    """Count the true pairs found per register category, broken down by matching phase.

    True pair totals are derived from the bank row count per id, without enumerating the pairs.
    """
    keys = [*run.scope, "numeric_id"]
    bank_counts = (
        with_numeric_id(run.ledgers.bank)
        .groupBy(*keys)
        .agg(F.count("*").alias("bank_rows"))
    )
    true_counts = (
        with_numeric_id(run.ledgers.register)
        .groupBy(*keys, "category")
        .count()
        .join(bank_counts, keys)
        .select("category", (F.col("count") * F.col("bank_rows")).alias("true_pairs"))
    )
    seeded, scored = (
        run.ledgers.attach(pairs, ID).filter(is_true_pair())
        for pairs in (run.seed_rows, run.scored_rows)
    )
    seeded = seeded.withColumn("found_by_amount", F.lit(1))
    scored = scored.groupBy(*run.scope, "entry_id").agg(
        F.count("*").alias("found_by_score")
    )
    hits = union_by_name(
        *(run.ledgers.attach(pairs, "category") for pairs in (seeded, scored))
    )
    hit_count = F.col("found_by_amount") + F.col("found_by_score")
    totals = sum_counts(
        union_by_name(true_counts, hits),
        ["category"],
        ["true_pairs", "found_by_amount", "found_by_score"],
    )
    return totals.withColumns(
        {
            "missed": F.col("true_pairs") - hit_count,
            "found_share": hit_count / F.col("true_pairs"),
        }
    )


def explain_misses(run: Reconciliation) -> DataFrame:
    """Return every missed true pair with its `reason`, its `true_confidence` and the row matched instead."""
    scope = run.scope
    matches = run.matches.select(
        *scope,
        "line_id",
        "phase",
        F.col("entry_id").alias("chosen_entry_id"),
        F.col("confidence_score").alias("chosen_confidence"),
    )
    seeded = run.seeds.select(*scope, "entry_id", F.lit(True).alias("entry_seeded"))
    missed = (
        true_pairs(run.ledgers)
        .select(*scope, "line_id", "entry_id")
        .join(matches, row_key("line_id", scope), "left")
        .filter(~F.col("entry_id").eqNullSafe(F.col("chosen_entry_id")))
        .join(seeded, row_key("entry_id", scope), "left")
    )
    confidence = F.col("confidence_score")
    reason = (
        F.when((F.col("phase") == SEED) | F.col("entry_seeded"), "seeded_elsewhere")
        .when(confidence < run.config.threshold, "below_threshold")
        .when(confidence == F.col("chosen_confidence"), "lost_tie")
        .otherwise("outscored")
    )
    return run.explain(run.ledgers.with_both(materialize(missed))).select(
        *scope,
        "line_id",
        "entry_id",
        reason.alias("reason"),
        confidence.alias("true_confidence"),
        "chosen_entry_id",
    )


def compare_variants(
    run: Reconciliation, scored: DataFrame, num_variants: int, num_folds: int = 1
) -> DataFrame:
    """Counts and ratios of the run's seeds plus each of several alternative sets of scored matches.

    `scored` numbers its sets in `variant`, from 0. The result has a row for every `variant` and `fold`, a fold
    being the first scope column modulo `folds`. A pair is looked up once, with a bit per variant that has it.
    """
    if num_variants > MAX_VARIANTS:
        raise ValueError(
            f"at most {MAX_VARIANTS} variants can be compared at once, got {num_variants}"
        )
    scope, one = run.scope, F.lit(1)
    full_mask = F.lit((1 << num_variants) - 1).cast("long").alias("bits")
    variant_bit = F.expr("shiftleft(1L, CAST(variant AS INT))")
    proposals = materialize(
        scored.groupBy(*scope, "line_id", "entry_id").agg(
            F.bit_or(variant_bit).alias("bits")
        )
    )
    id_pairs = (
        union_by_name(
            run.with_residual_ids(proposals),
            run.ledgers.attach(run.seed_rows, ID).select(*scope, *ID_PAIR, full_mask),
        )
        .groupBy(*scope, *ID_PAIR)
        .agg(F.bit_or("bits").alias("bits"))
    )
    fold = (
        (F.pmod(scope[0], F.lit(num_folds)) if num_folds > 1 else F.lit(0))
        .cast("int")
        .alias("fold")
    )
    partial_counts = union_by_name(
        proposals.select(fold, "bits", one.alias("scored_matches")),
        id_pairs.select(
            fold, "bits", one.alias("proposed"), _indicator(is_true_pair(), "correct")
        ),
        run.ledgers.bank.select(fold, full_mask, one.alias("expected")),
        run.spark.range(0, num_folds, numPartitions=1).select(
            F.col("id").cast("int").alias("fold"), full_mask
        ),
    )
    count_columns = ["scored_matches", *PAIR_COUNTS]
    variant_counts = (
        sum_counts(partial_counts, ["fold", "bits"], count_columns)
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(num_variants - 1))))
        .filter(F.getbit("bits", F.col("variant")) == 1)
    )
    return with_ratios(sum_counts(variant_counts, ["fold", "variant"], count_columns))


def is_true_pair() -> Column:
    return ids_match(*map(F.col, ID_PAIR))


def _indicator(condition: Column, name: str) -> Column:
    return condition.cast("int").alias(name)


def _ratio_terms() -> dict[str, tuple[Column, Column]]:
    expected, proposed, correct = map(F.col, PAIR_COUNTS)
    return dict(
        zip(
            RATIOS,
            [
                (correct, proposed),
                (correct, expected),
                (2 * correct, proposed + expected),
            ],
        )
    )
