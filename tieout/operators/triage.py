"""Flag matches and anomalies for manual review, and apply the accountants' verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import lag_days
from tieout.functions.money import TOTAL_TYPE, direction, classify_amount_error, total
from tieout.functions.scores import SCORE_UNITS, SCORE_COLUMNS, round_score
from tieout.operators.frames import first_n_per_key, rank_top_n_per_key
from tieout.operators.ledgers import REGISTER, Ledgers, select_side
from tieout.operators.pair_scoring import PairScorer
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.search import PartnerSearch
from tieout.scratch import materialize

CONFIRM = "confirm"
REJECT = "reject"


def get_latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return the latest confirm or reject decision for each pair."""
    return first_n_per_key(
        decisions.filter(_is_verdict()), ["line_id", "entry_id"], _latest_first()
    )


def explain_reviewed_pairs(scorer: PairScorer, decisions: DataFrame) -> DataFrame:
    """Return the score terms and confidence of every reviewed pair, with the decision that set its `verdict`."""
    verdicts = decisions.withColumn("verdict", F.when(_is_verdict(), F.col("verdict")))
    reviewed_pairs = first_n_per_key(
        verdicts, ["line_id", "entry_id"], [F.col("verdict").isNull(), *_latest_first()]
    )
    return scorer.explain(scorer.ledgers.locate(reviewed_pairs)).select(
        "line_id",
        "entry_id",
        *scorer.scope,
        "lag_days",
        *(round_score(F.col(term)).alias(term) for term in SCORE_COLUMNS),
        "confidence_score",
        "verdict",
        "decision_id",
        "decided_at",
    )


def resolve_verdicts(
    proposals: DataFrame, verdicts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Override each bank row's `proposed_entry_id` using `verdicts`, which holds the latest verdict per pair.

    The most recently confirmed pair takes precedence. If there is none, a rejected proposal is cleared.
    """
    line_keys = [*scope, "line_id"]
    confirmed = first_n_per_key(
        verdicts.filter(F.col("verdict") == CONFIRM), line_keys, _latest_first()
    ).select(
        *line_keys,
        F.col("entry_id").alias("chosen"),
        F.col("decision_id").alias("confirmed_by"),
    )
    rejected = verdicts.filter(F.col("verdict") == REJECT).select(
        *line_keys,
        F.col("entry_id").alias("proposed_entry_id"),
        F.col("decision_id").alias("rejected_by"),
    )
    proposed_id = F.col("proposed_entry_id")
    confirmed_id = F.col("chosen")
    not_rejected = F.col("rejected_by").isNull()
    status = (
        F.when(confirmed_id == proposed_id, "confirmed")
        .when(confirmed_id.isNotNull(), "manual")
        .when(~not_rejected, "rejected")
        .when(proposed_id.isNotNull(), "automatic")
        .otherwise("unmatched")
    )
    return (
        proposals.join(confirmed, line_keys, "left")
        .join(rejected, [*line_keys, "proposed_entry_id"], "left")
        .select(
            *line_keys,
            proposed_id,
            F.coalesce(confirmed_id, F.when(not_rejected, proposed_id)).alias(
                "entry_id"
            ),
            status.alias("status"),
            F.coalesce("confirmed_by", "rejected_by").alias("decision_id"),
        )
    )


def shortlist_candidates(run: Reconciliation, top_n: int = 3) -> DataFrame:
    """Return the `top_n` candidates for each residual bank row, with no minimum score, and flag the `accepted` one."""
    is_accepted = (F.col("candidate_rank") == 1) & (
        F.col("confidence_score") >= run.config.threshold
    )
    return run.search.best(run.lags, keep=top_n).select(
        *run.scope,
        "line_id",
        "candidate_rank",
        "entry_id",
        "confidence_score",
        is_accepted.alias("accepted"),
    )


def find_low_margin_matches(run: Reconciliation, margin: float = 0.05) -> DataFrame:
    """The scored matches that beat their runner-up by less than `margin`."""
    threshold = run.config.threshold

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("candidate_rank") == rank, F.col(column)))

    return (
        run.search.best(run.lags, keep=2, floor=threshold - margin - 1 / SCORE_UNITS)
        .groupBy(*run.scope, "line_id")
        .agg(
            value_at_rank(1, "entry_id").alias("entry_id"),
            value_at_rank(1, "confidence_score").alias("confidence_score"),
            value_at_rank(2, "entry_id").alias("runner_up_entry_id"),
            value_at_rank(2, "confidence_score").alias("runner_up_confidence"),
        )
        .withColumn(
            "margin",
            round_score(F.col("confidence_score") - F.col("runner_up_confidence")),
        )
        .filter((F.col("confidence_score") >= threshold) & (F.col("margin") < margin))
    )


def find_contested_entries(run: Reconciliation) -> DataFrame:
    """Return register rows matched by multiple bank rows, which indicates duplicate charges or incorrect matches."""
    return (
        run.scored_rows.groupBy("entry_id", *run.scope)
        .agg(
            F.count("*").alias("claims"),
            F.min("line_id").alias("first_line_id"),
            F.min_by("line_id", F.struct(-F.col("confidence_score"), "line_id")).alias(
                "best_line_id"
            ),
            F.max("confidence_score").alias("best_confidence"),
            F.min("amount_check").alias("amount_check"),
            total(F.col("amount_bank")).alias("claimed_amount"),
        )
        .filter(F.col("claims") > 1)
    )


def explain_amount_gaps(pairs: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the pairs whose amounts differ, with the `amount_gap` to book and the likely error type (`slip`)."""
    bank_amount = F.col("amount_bank")
    register_amount = F.col("amount_check")
    return pairs.filter(bank_amount != register_amount).select(
        *scope,
        "line_id",
        "entry_id",
        bank_amount,
        register_amount,
        (bank_amount - register_amount).cast(TOTAL_TYPE).alias("amount_gap"),
        classify_amount_error(bank_amount, register_amount).alias("slip"),
    )


def find_suspect_seeds(run: Reconciliation) -> DataFrame:
    """Return seeds that may be false positives: they score below the threshold or have opposite transaction directions."""
    flags = {
        "low_confidence": F.col("confidence_score") < run.config.threshold,
        "direction_conflict": F.nvl(
            direction(F.col("type_bank")) != direction(F.col("type_check")),
            F.lit(False),
        ),
    }
    return (
        run.explain(run.with_date_term(run.ledgers.attach(run.seed_rows, "txn_type")))
        .withColumns(flags)
        .filter(F.col("low_confidence") | F.col("direction_conflict"))
        .select(
            *run.scope,
            "line_id",
            "entry_id",
            "amount",
            "lag_days",
            "confidence_score",
            *flags,
        )
    )


def find_uncertain_matches(
    run: Reconciliation, decisions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Among best candidates without a verdict, return the `top_n` per scope that score closest to the threshold."""
    confidence = F.col("confidence_score")
    threshold = run.config.threshold
    decided = decisions.filter(_is_verdict()).select("line_id", "entry_id").distinct()
    undecided = run.best_candidates.join(
        decided, ["line_id", "entry_id"], "anti"
    ).withColumns(
        {
            "distance": round_score(F.abs(confidence - threshold)),
            "accepted": confidence >= threshold,
        }
    )
    return rank_top_n_per_key(
        undecided, run.scope, ["distance", "line_id"], top_n, "queue_position"
    ).select(
        *run.scope,
        "queue_position",
        "line_id",
        "entry_id",
        "confidence_score",
        "distance",
        "accepted",
    )


def suggest_for_anomalies(run: Reconciliation) -> DataFrame:
    """Return every register anomaly with its best-matching bank anomaly, if there is one."""
    anomalies = materialize(run.anomalies)
    join_keys = ["entry_id", *run.scope]
    best_matches = PartnerSearch(
        anomalies, run.model, run.config, seeker=REGISTER
    ).best(run.lags)
    ledgers = Ledgers.from_stacked(anomalies, run.scope)
    suggestions = ledgers.with_register(
        ledgers.with_bank(materialize(best_matches), shared=True), shared=False
    ).select(
        *join_keys,
        "line_id",
        "confidence_score",
        lag_days().alias("lag_days"),
        (F.col("amount_bank") - F.col("amount_check"))
        .cast(TOTAL_TYPE)
        .alias("amount_gap"),
    )
    return (
        select_side(anomalies, REGISTER)
        .select(*join_keys)
        .join(suggestions, join_keys, "left")
    )


def confidence_quantiles(
    candidates: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate `confidence_score` quantiles per key, using mergeable sketches with a rank error of 1/`accuracy`."""
    values = F.percentile_approx(
        "confidence_score", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = F.inline(F.arrays_zip(F.lit(list(percentiles)), "values")).alias(
        "quantile_percent", "confidence_score"
    )
    return (
        candidates.groupBy(*keys)
        .agg(F.count("*").alias("n"), values.alias("values"))
        .select(*keys, "n", quantiles)
        .select(*keys, "quantile_percent", "n", "confidence_score")
    )


def _is_verdict() -> Column:
    return F.col("verdict").isin(CONFIRM, REJECT)


def _latest_first() -> list[Column]:
    return [F.desc("decided_at"), F.desc("decision_id")]
