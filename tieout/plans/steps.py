"""The intermediate tables of a reconciliation, in pipeline order.

Use them to trace how a row got its outcome. Each query is built on the same operators as the full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.scores import SCORE_COLUMNS
from tieout.functions.text import filled
from tieout.operators import evaluation, reports
from tieout.operators.evaluation import ID_PAIR, PAIR_COUNTS
from tieout.operators.frames import union_by_name, sum_counts
from tieout.operators.lags import learn_lags
from tieout.operators.ledgers import (
    BANK,
    DETAIL_COLUMNS,
    ID,
    REGISTER,
    members,
    with_side_column_names,
)
from tieout.operators.seeding import count_by_amount
from tieout.plans import inputs
from tieout.plans.reporting import audit_report
from tieout.plans.uploads import csv_scan

_ROW = ("account_id", "side", "row_id")
_PAIR = ("account_id", "line_id", "entry_id")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded record's parsed date and whether its validation error is `bad_date`."""
    bad_date = F.col("problem").eqNullSafe("bad_date").alias("bad_date")
    return csv_scan(spark, data_dir).select(
        "upload_id", "side", "record_no", "txn_date", bad_date
    )


def side_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger rows with the `*_bank` or `*_check` column names used in pairs and reports."""
    ledgers = inputs.ledgers(spark, data_dir)
    rows = union_by_name(
        with_side_column_names(ledgers.bank, BANK),
        with_side_column_names(ledgers.register, REGISTER),
    )
    return rows.select(*_PAIR, *reports.PAIR_COLUMNS)


def singleton_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that occur exactly once within an account and ledger side."""
    amount_counts = count_by_amount(
        inputs.ledgers(spark, data_dir).stacked(), ["account_id", "side"]
    )
    return amount_counts.filter("bank_count + register_count = 1").select(
        "account_id", "side", "amount"
    )


def shared_unique_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that occur exactly once in each of an account's two ledgers."""
    return inputs.get_seed_matches(inputs.ledgers(spark, data_dir)).select(
        "account_id", "amount"
    )


def seed_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows that belong to a seed match."""
    ledgers = inputs.ledgers(spark, data_dir)
    return ledgers.stacked().join(
        members(inputs.get_seed_matches(ledgers), ledgers.scope), list(_ROW), "semi"
    )


def seed_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed matches: bank and register rows joined on a shared unique amount."""
    return inputs.get_seed_matches(inputs.ledgers(spark, data_dir)).select(
        *_PAIR, "amount"
    )


def residual_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows without a seed match, which are the input to scoring."""
    return inputs.get_residual_rows(inputs.ledgers(spark, data_dir))


def lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clearing lag of each seed match, in days."""
    return inputs.get_seed_matches(inputs.ledgers(spark, data_dir)).select(
        *_PAIR, "lag_days"
    )


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each account's seed matches at each lag."""
    return _lags(spark, data_dir).drop("p_date")


def lag_peak_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lag's date score: its count divided by that of the account's most frequent lag."""
    return _lags(spark, data_dir).select("account_id", "lag_days", "p_date")


def lag_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag probabilities, globally sorted by account and ascending lag."""
    return (
        _lags(spark, data_dir)
        .select("account_id", "lag_days", "probability")
        .orderBy("account_id", "lag_days")
    )


def fill_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description used to score each residual row, with nulls replaced by empty strings."""
    return residual_anti_join(spark, data_dir).select(
        *_ROW, filled(F.col("description")).alias("text")
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component scores of pairs that meet the threshold and are within 0.01 of their bank row's best.

    Among tied pairs, only the one with the earliest register entry is kept.
    """
    run = inputs.reconciliation(spark, data_dir)
    return run.search.contenders(run.lags, margin=0.01).select(*_PAIR, *SCORE_COLUMNS)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residual bank row's best candidate, accepted or not. Ties go to the earliest register row."""
    return inputs.reconciliation(spark, data_dir).best_candidates.select(
        *_PAIR, "confidence_score"
    )


def cosine_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text score and both descriptions for each best candidate."""
    return _explain_best_candidates(spark, data_dir).select(
        *_PAIR, "description_bank", "description_check", "text_score"
    )


def lag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date score and lag for each best candidate. A lag not seen in any seed match scores 0."""
    return _explain_best_candidates(spark, data_dir).select(
        *_PAIR, "lag_days", "p_date"
    )


def amount_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount score and both amounts for each best candidate."""
    return _explain_best_candidates(spark, data_dir).select(
        *_PAIR, "amount_bank", "amount_check", "amount_score"
    )


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three component scores and their weighted sum for each best candidate."""
    return inputs.reconciliation(spark, data_dir).best_candidates


def confidence_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidates that meet the confidence threshold."""
    return inputs.reconciliation(spark, data_dir).scored.select(
        *_PAIR, "confidence_score"
    )


def attach_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Those scored matches with the dates of both rows."""
    run = inputs.reconciliation(spark, data_dir)
    return run.search.matched_rows(run.lags).select(*_PAIR, "date_bank", "date_check")


def anomaly_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual rows without a scored match."""
    return inputs.reconciliation(spark, data_dir, ID, "txn_type").anomalies


def match_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match type of every match and anomaly."""
    return reports.with_match_type(
        inputs.reconciliation(spark, data_dir).outcomes
    ).select(*_PAIR, "match_type")


def report_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of matches and anomalies, including the optional ledger columns."""
    rows = reports.build_detailed_rows(
        inputs.reconciliation(spark, data_dir, *DETAIL_COLUMNS)
    )
    return rows.select(
        *_PAIR, *reports.REPORT_COLUMNS, *reports.SEED_EXTRAS, "text_score", "lag_days"
    )


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auditor-facing report, without internal row ids."""
    return audit_report(spark, data_dir).select("account_id", *reports.REPORT_COLUMNS)


def id_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's transaction id without its one-letter ledger prefix."""
    return evaluation.with_numeric_id(inputs.ledgers(spark, data_dir).stacked()).select(
        *_ROW, "numeric_id"
    )


def id_suffix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth for evaluation: distinct pairs of transaction ids with the same suffix."""
    return evaluation.true_id_pairs(inputs.ledgers(spark, data_dir))


def proposed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id pairs proposed by the two matching phases, labeled by phase."""
    return evaluation.proposed_id_pairs(inputs.reconciliation(spark, data_dir, ID))


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction id pair of every match, including duplicates."""
    return proposed_pairs(spark, data_dir).drop("phase")


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed id pairs, deduplicated."""
    return match_pairs(spark, data_dir).distinct()


def true_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed id pairs that match the ground truth."""
    return (
        distinct_pairs(spark, data_dir)
        .filter(evaluation.is_true_pair())
        .select("account_id", *ID_PAIR)
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the pair counts, precision, recall and F1 for the whole run."""
    run = inputs.reconciliation(spark, data_dir, ID)
    proposed = evaluation.proposed_id_pairs(run)
    ground_truth = evaluation.true_id_pairs(run.ledgers)
    account_metrics = evaluation.evaluate_id_pairs(
        proposed, ground_truth, run.ledgers.bank, run.scope
    )
    return evaluation.with_ratios(sum_counts(account_metrics, [], PAIR_COUNTS))


def seed_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review table's confidence and amounts. Seed matches get 1.0 and the same amount on both sides."""
    review_rows = reports.build_review_rows(inputs.reconciliation(spark, data_dir))
    return review_rows.select(
        *_PAIR, "confidence_score", "amount", "amount_bank", "amount_check"
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first match of each matched register row, as shown in transaction lookups."""
    first_matches = reports.first_matches(inputs.reconciliation(spark, data_dir))
    return first_matches.select(*_PAIR, "match_type", "confidence_score")


def unmatched_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each register row is unmatched."""
    return _get_entry_outcomes(spark, data_dir).select(
        "account_id", "entry_id", "is_anomaly"
    )


def transaction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label used to select each register row."""
    return reports.label_register(inputs.ledgers(spark, data_dir).register).select(
        "account_id", "entry_id", "label"
    )


def display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence and bank amount of each register row's match, formatted for display."""
    return _get_entry_outcomes(spark, data_dir).select(
        "account_id", "entry_id", "confidence_text", "bank_amount_text"
    )


def _get_entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.entry_outcomes(inputs.reconciliation(spark, data_dir))


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn_lags(
        inputs.get_seed_matches(inputs.ledgers(spark, data_dir)), ["account_id"]
    )


def _explain_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    run = inputs.reconciliation(spark, data_dir)
    return run.explain(
        run.residual_ledgers.with_both(run.best_candidates.select(*_PAIR))
    )
