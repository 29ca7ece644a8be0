"""DuckDB SQL equivalents of the queries in `reporting`."""

from tieout.plans.inputs_sql import (
    PAIR_DETAIL_COLUMNS,
    RECONCILIATION_CTES,
    SIGNED_AMOUNT,
    txn_sign_sql,
)

AUDIT_REPORT = f"{RECONCILIATION_CTES} SELECT * FROM report"

RECONCILE = AUDIT_REPORT

CSV_REPORT_SINK = f"""{RECONCILIATION_CTES}
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY match_type, line_id, entry_id) AS position,
       match_type, confidence_score, date_bank, date_check, amount, amount_bank, amount_check,
       nullif(description_bank, '') AS description_bank, nullif(description_check, '') AS description_check,
       nullif(transaction_id_bank, '') AS transaction_id_bank, nullif(transaction_id_check, '') AS transaction_id_check
FROM report"""

PHASE_COUNTS = f"""{RECONCILIATION_CTES}
SELECT account_id, count(line_id) AS bank_rows, count(DISTINCT entry_id) AS register_rows, count(amount) AS seeds,
       count(confidence_score) AS scored_matches, count(amount) + count(confidence_score) AS total_matches,
       count(*) FILTER (entry_id IS NULL) AS bank_anomalies, count(*) FILTER (line_id IS NULL) AS register_anomalies
FROM report GROUP BY account_id"""

REVIEW_TABLE = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, entry_id, match_type, confidence_score, text_score, {PAIR_DETAIL_COLUMNS},
       amount_bank, amount_check, amount, s.* EXCLUDE (line_id)
FROM review
LEFT JOIN (SELECT line_id, lag_days, type_bank, type_check, balance, category, notes FROM seeds) s USING (line_id)"""

INSPECT_TRANSACTIONS = f"""{RECONCILIATION_CTES},
firsts AS (FROM review QUALIFY line_id = min(line_id) OVER (PARTITION BY entry_id))
SELECT entry_id, account_id,
       coalesce(transaction_id, 'nan') || ' | ' || coalesce(description, 'nan')
           || ' ($' || coalesce(r.amount::VARCHAR, 'nan') || ')' AS label,
       txn_date AS date_check, line_id IS NULL AS is_anomaly, line_id, match_type, confidence_score,
       round(confidence_score::DECIMAL(12, 9) * 100, 1)::VARCHAR || '%' AS confidence_text,
       if(line_id IS NULL, NULL, '$' || coalesce(amount_bank::VARCHAR, 'nan')) AS bank_amount_text,
       transaction_id_bank, date_bank, description_bank
FROM register r LEFT JOIN firsts USING (account_id, entry_id)"""

LOOKUP_BY_ID = f"""{RECONCILIATION_CTES}
SELECT request_id, q.account_id, transaction_id,
       CASE WHEN line_id IS NOT NULL THEN 'matched'
            WHEN EXISTS (FROM register r WHERE r.account_id = q.account_id AND r.transaction_id = q.transaction_id)
            THEN 'unmatched' ELSE 'unknown_id' END AS status,
       count(line_id) OVER (PARTITION BY request_id) AS hit_count,
       entry_id, line_id, match_type, confidence_score, transaction_id_bank, amount_bank
FROM lookup_requests q LEFT JOIN review h ON h.account_id = q.account_id AND transaction_id_check = transaction_id
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY match_type, line_id) = 1"""

ANOMALY_AGING = f"""{RECONCILIATION_CTES},
closing AS (SELECT account_id, max(txn_date) AS closing_day FROM ledger_rows GROUP BY ALL)
SELECT account_id, side,
       CASE WHEN txn_date IS NULL THEN 'undated' WHEN closing_day - txn_date <= 30 THEN '0-30'
            WHEN closing_day - txn_date <= 60 THEN '31-60' WHEN closing_day - txn_date <= 90 THEN '61-90'
            ELSE 'over 90' END AS age_band,
       count(*) AS anomalies, coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_amount,
       min(txn_date) AS oldest_date
FROM anomalies JOIN closing USING (account_id) GROUP BY ALL"""

RECONCILIATION_PROOF = f"""{RECONCILIATION_CTES},
valued AS (SELECT *, {SIGNED_AMOUNT}::DECIMAL(28, 2) AS value FROM ledger_rows),
terms AS (
    SELECT account_id, side || '_net' AS term, value FROM valued
    UNION ALL
    SELECT account_id, side || '_unmatched', value FROM valued SEMI JOIN anomalies USING (side, row_id)
    UNION ALL
    SELECT m.account_id, 'match_difference', b.value - r.value FROM matches m
    JOIN valued b ON b.side = 'bank' AND b.row_id = line_id JOIN valued r ON r.side = 'register' AND r.row_id = entry_id
    UNION ALL
    SELECT m.account_id, 'reused_register', value FROM matches m JOIN valued ON side = 'register' AND row_id = entry_id
    QUALIFY row_number() OVER (PARTITION BY entry_id) > 1)
SELECT account_id,
       sum(if(term = 'bank_net', value, 0))::DECIMAL(28, 2) AS bank_net,
       sum(if(term = 'register_net', value, 0))::DECIMAL(28, 2) AS register_net,
       sum(if(term = 'bank_unmatched', value, 0))::DECIMAL(28, 2) AS bank_unmatched,
       sum(if(term = 'register_unmatched', value, 0))::DECIMAL(28, 2) AS register_unmatched,
       sum(if(term = 'match_difference', value, 0))::DECIMAL(28, 2) AS match_difference,
       sum(if(term = 'reused_register', value, 0))::DECIMAL(28, 2) AS reused_register
FROM terms GROUP BY account_id"""

MONTH_END_OUTSTANDING = f"""{RECONCILIATION_CTES},
month_ends AS (SELECT DISTINCT account_id, last_day(txn_date) AS month_end FROM bank WHERE txn_date IS NOT NULL),
entries AS (
    SELECT *, {txn_sign_sql("txn_type")} AS direction FROM register
    LEFT JOIN (SELECT entry_id, min(date_bank) AS cleared FROM matches GROUP BY ALL) USING (entry_id))
SELECT m.account_id, month_end, count(entry_id) AS outstanding_entries,
       coalesce(sum(amount) FILTER (direction = -1), 0)::DECIMAL(28, 2) AS outstanding_payments,
       coalesce(sum(amount) FILTER (direction = 1), 0)::DECIMAL(28, 2) AS deposits_in_transit
FROM month_ends m LEFT JOIN entries e
  ON e.account_id = m.account_id AND txn_date <= month_end AND coalesce(cleared, 'infinity') > month_end
GROUP BY ALL"""
