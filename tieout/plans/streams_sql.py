"""DuckDB SQL for the results of the queries in `streams` after all available input is processed."""

from tieout.plans.inputs_sql import (
    ID_SUFFIXES_MATCH,
    METRIC_COLUMNS,
    RECONCILIATION_CTES,
    SIGNED_AMOUNT,
    accepted_matches_sql,
    embeddings_sql,
    lag_distribution_sql,
    text_score_sql,
)
from tieout.plans.uploads_sql import RECONCILE_CSV_FILES, UPLOAD_VALIDATION

STREAM_RECONCILE = f"{RECONCILIATION_CTES} SELECT account_id, line_id, entry_id, match_type, confidence_score FROM report"

STREAM_RECONCILE_UPLOADS = f"""
WITH uploads AS ({UPLOAD_VALIDATION}),
counts AS (
    SELECT upload_id, count(amount) AS seeds, count(confidence_score) AS scored_matches,
           count(*) FILTER (match_type LIKE '%(Bank%') AS bank_anomalies,
           count(*) FILTER (match_type LIKE '%(Check%') AS register_anomalies, count(bank_record_no) AS expected,
           count(DISTINCT (transaction_id_bank, transaction_id_check)) FILTER (match_type LIKE 'Phase%') AS proposed,
           count(DISTINCT (transaction_id_bank, transaction_id_check)) FILTER ({ID_SUFFIXES_MATCH}) AS correct
    FROM uploads LEFT JOIN ({RECONCILE_CSV_FILES}) USING (upload_id) WHERE status = 'accepted' GROUP BY ALL)
SELECT upload_id, account_id, status, seeds, scored_matches, bank_anomalies, register_anomalies, {METRIC_COLUMNS}
FROM uploads LEFT JOIN counts USING (upload_id)"""

STREAM_SCORED_MATCH = f"""{RECONCILIATION_CTES},
proposals AS ({accepted_matches_sql(f"({text_score_sql('any_pair')})")})
SELECT account_id, line_id, entry_id, confidence_score, entry_id IS NULL AS is_anomaly
FROM bank LEFT JOIN proposals USING (account_id, line_id)"""

STREAM_UNIQUE_AMOUNT_MATCH = f"{RECONCILIATION_CTES} SELECT account_id, line_id, entry_id, amount, lag_days FROM seeds"

STREAM_LAG_MODEL = f"{RECONCILIATION_CTES} {lag_distribution_sql('seeds LEFT JOIN accounts USING (account_id)', 'bank_code')}"

STREAM_UNCLEARED_ENTRIES = """
SELECT entry_id, account_id, txn_date, amount, txn_date + 5 AS due_date
FROM check_register r
WHERE amount IS NOT NULL AND due_date < (SELECT max(txn_date) FROM bank_statements)
  AND NOT EXISTS (FROM bank_statements b WHERE b.account_id = r.account_id AND b.amount = r.amount
                                           AND b.txn_date BETWEEN r.txn_date AND r.txn_date + 5)"""

STREAM_DAILY_TOTALS = f"""{RECONCILIATION_CTES}
SELECT account_id, txn_date, count(*) FILTER (side = 'bank') AS bank_rows,
       count(*) FILTER (side = 'register') AS register_rows,
       sum(if(side = 'bank', value, 0))::DECIMAL(28, 2) AS bank_net,
       sum(if(side = 'register', value, 0))::DECIMAL(28, 2) AS register_net,
       (bank_net - register_net)::DECIMAL(28, 2) AS net_gap
FROM (SELECT *, {SIGNED_AMOUNT} AS value FROM ledger_rows) GROUP BY account_id, txn_date"""

STREAM_DEDUP_BANK_FEED = """
SELECT account_id, transaction_id, txn_date, description, amount, txn_type, balance, min(line_id) AS line_id
FROM bank_statements GROUP BY ALL"""

STREAM_EMBEDDING_STORE = embeddings_sql("SELECT description FROM bank_statements")
