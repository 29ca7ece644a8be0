"""DuckDB SQL equivalents of the queries in `triage`."""

from tieout.plans.inputs_sql import (
    RECONCILIATION_CTES,
    txn_sign_sql,
    confidence_score_sql,
    text_score_sql,
)

SCORE_GIVEN_PAIRS = f"""{RECONCILIATION_CTES},
verdicts AS (
    SELECT line_id, entry_id,
           first(verdict ORDER BY decided_at DESC, decision_id DESC)
               FILTER (verdict IN ('confirm', 'reject')) AS verdict
    FROM review_decisions GROUP BY ALL),
judged AS MATERIALIZED (FROM verdicts JOIN any_pair USING (line_id, entry_id))
SELECT line_id, entry_id, account_id, lag_days, round(text_score, 9) AS text_score, round(p_date, 9) AS p_date,
       round(amount_score, 9) AS amount_score, confidence_score, verdict
FROM ({confidence_score_sql(f"({text_score_sql('judged')})")})"""

TOP_CANDIDATES = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, place::INT AS candidate_rank, entry_id, confidence_score,
       place = 1 AND confidence_score >= 0.5 AS accepted
FROM ranked"""

ANOMALY_SUGGESTIONS = f"""{RECONCILIATION_CTES},
suggestions AS (
    FROM candidates ANTI JOIN scored USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY confidence_score DESC, line_id) = 1)
SELECT row_id AS entry_id, a.account_id, line_id, confidence_score, lag_days,
       (amount_bank::DECIMAL(28, 2) - amount_check)::DECIMAL(28, 2) AS amount_gap
FROM anomalies a LEFT JOIN suggestions ON entry_id = row_id WHERE side = 'register'"""

AMBIGUOUS_MATCHES = f"""{RECONCILIATION_CTES}
SELECT m.account_id, line_id, m.entry_id, m.confidence_score, r.entry_id AS runner_up_entry_id,
       r.confidence_score AS runner_up_confidence, round(m.confidence_score - r.confidence_score, 9) AS margin
FROM scored m JOIN ranked r USING (line_id) WHERE place = 2 AND margin < 0.05"""

CONTESTED_REGISTER_ROWS = f"""{RECONCILIATION_CTES}
SELECT entry_id, account_id, count(*) AS claims, min(line_id) AS first_line_id,
       first(line_id ORDER BY confidence_score DESC, line_id) AS best_line_id, max(confidence_score) AS best_confidence,
       amount_check, coalesce(sum(amount_bank), 0)::DECIMAL(28, 2) AS claimed_amount
FROM scored GROUP BY ALL HAVING claims > 1"""

AMOUNT_DISCREPANCIES = f"""{RECONCILIATION_CTES},
gaps AS (
    SELECT *, amount_bank::DECIMAL(28, 2) AS posted, amount_check::DECIMAL(28, 2) AS written,
           replace(posted::TEXT, '.', '') AS d,
           [d[:i - 1] || d[i + 1] || d[i] || d[i + 2:] FOR i IN range(1, length(d))] AS swaps
    FROM scored WHERE amount_bank <> amount_check)
SELECT account_id, line_id, entry_id, amount_bank, amount_check, (posted - written)::DECIMAL(28, 2) AS amount_gap,
       CASE WHEN written = -posted THEN 'wrong_sign'
            WHEN written = round(posted) THEN 'rounded'
            WHEN abs(amount_gap) <= 0.05 THEN 'cents_off'
            WHEN written IN (posted * 10, posted * 100) OR posted IN (written * 10, written * 100) THEN 'moved_point'
            WHEN replace(written::TEXT, '.', '') IN swaps THEN 'swapped_digits'
            ELSE 'unexplained' END AS slip
FROM gaps"""

SUSPECT_SEEDS = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, entry_id, amount, lag_days, confidence_score, confidence_score < 0.5 AS low_confidence,
       coalesce({txn_sign_sql("type_bank")} <> {txn_sign_sql("type_check")}, false) AS direction_conflict
FROM ({confidence_score_sql(f"({text_score_sql('seeds')})")}) WHERE low_confidence OR direction_conflict"""

REVIEW_QUEUE = f"""{RECONCILIATION_CTES},
undecided AS (
    SELECT *, round(abs(confidence_score - 0.5), 9) AS distance FROM best
    ANTI JOIN (FROM review_decisions WHERE verdict IN ('confirm', 'reject')) USING (line_id, entry_id))
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY distance, line_id))::INT AS queue_position,
       line_id, entry_id, confidence_score, distance, confidence_score >= 0.5 AS accepted
FROM undecided QUALIFY queue_position <= 10"""
