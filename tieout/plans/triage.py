"""Queries that help accountants triage matches and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import triage
from tieout.plans import inputs
from tieout.sources.tables import read_table


def score_given_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence and component scores of every pair reviewed by an accountant."""
    decisions = read_table(spark, data_dir, "review_decisions")
    reviewed_pairs = triage.explain_reviewed_pairs(
        inputs.build_pair_scoring(spark, data_dir), decisions
    )
    return reviewed_pairs.drop("decision_id", "decided_at")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three register candidates for each residual bank row."""
    return triage.shortlist_candidates(inputs.reconciliation(spark, data_dir))


def anomaly_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the highest-scoring unmatched bank row for each unmatched register row."""
    return triage.suggest_for_anomalies(inputs.reconciliation(spark, data_dir))


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted matches with a small confidence margin over the runner-up."""
    return triage.find_low_margin_matches(inputs.reconciliation(spark, data_dir))


def contested_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return register rows matched to more than one bank row."""
    return triage.find_contested_entries(inputs.reconciliation(spark, data_dir))


def amount_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify matches whose amounts differ as register data-entry errors or, if unexplained, likely false matches."""
    run = inputs.reconciliation(spark, data_dir)
    return triage.explain_amount_gaps(run.search.matched_rows(run.lags), run.scope)


def suspect_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seed matches whose amounts may be equal by coincidence."""
    return triage.find_suspect_seeds(inputs.reconciliation(spark, data_dir, "txn_type"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten most uncertain matches that have not been confirmed or rejected."""
    decisions = read_table(spark, data_dir, "review_decisions")
    return triage.find_uncertain_matches(
        inputs.reconciliation(spark, data_dir), decisions
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of best-candidate confidence scores for each bank."""
    best_candidates = inputs.reconciliation(spark, data_dir).best_candidates
    return triage.confidence_quantiles(
        inputs.with_bank_code(spark, data_dir, best_candidates), ["bank_code"]
    )
