"""DuckDB SQL equivalents of the queries in `steps`."""

from tieout.plans.evaluation_sql import MATCH_METRICS
from tieout.plans.inputs_sql import (
    PAIR_DETAIL_COLUMNS,
    METRIC_COLUMNS,
    RECONCILIATION_CTES,
)
from tieout.plans.reporting_sql import INSPECT_TRANSACTIONS
from tieout.plans.uploads_sql import CSV_SCAN

_PAIR_KEYS = "account_id, line_id, entry_id"
_TRANSACTION_ID_KEYS = "account_id, transaction_id_bank, transaction_id_check"

PARSE_DATE = f"""
SELECT upload_id, side, record_no, txn_date, problem IS NOT DISTINCT FROM 'bad_date' AS bad_date FROM ({CSV_SCAN})"""

SIDE_COLUMNS = f"""
SELECT {_PAIR_KEYS}, {PAIR_DETAIL_COLUMNS}, amount_bank, amount_check FROM (
    SELECT account_id, line_id, transaction_id AS transaction_id_bank, txn_date AS date_bank,
           description AS description_bank, amount AS amount_bank FROM bank_statements
    UNION ALL BY NAME
    SELECT account_id, entry_id, transaction_id AS transaction_id_check, txn_date AS date_check,
           description AS description_check, amount AS amount_check FROM check_register)"""

SINGLETON_AMOUNTS = f"{RECONCILIATION_CTES} SELECT account_id, side, amount FROM ledger_rows GROUP BY ALL HAVING count(amount) = 1"

SHARED_UNIQUE_AMOUNTS = f"{RECONCILIATION_CTES} FROM seed_amounts"

SEED_SEMI_JOIN = f"{RECONCILIATION_CTES} FROM ledger_rows SEMI JOIN seed_amounts USING (account_id, amount)"

SEED_EQUI_JOIN = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, amount FROM seeds"

RESIDUAL_ANTI_JOIN = f"{RECONCILIATION_CTES} FROM residual"

LAG_DAYS = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, lag_days FROM seeds"

LAG_HISTOGRAM = (
    f"{RECONCILIATION_CTES} SELECT account_id, lag_days, n, probability FROM lags"
)

LAG_PEAK_NORMALIZE = (
    f"{RECONCILIATION_CTES} SELECT account_id, lag_days, p_date FROM lags"
)

LAG_SORT = f"{RECONCILIATION_CTES} SELECT account_id, lag_days, probability FROM lags ORDER BY account_id, lag_days"

FILL_DESCRIPTION = f"{RECONCILIATION_CTES} SELECT account_id, side, row_id, coalesce(description, '') AS text FROM residual"

CANDIDATE_PAIRS = f"""{RECONCILIATION_CTES}
SELECT {_PAIR_KEYS}, text_score, p_date, amount_score FROM candidates WHERE confidence_score >= 0.5
QUALIFY round(max(confidence_score) OVER (PARTITION BY line_id) - confidence_score, 9) <= 0.01
    AND entry_id = min(entry_id) OVER (PARTITION BY line_id, confidence_score)"""

BEST_CANDIDATE = (
    f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, confidence_score FROM best"
)

COSINE_SCORE = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, description_bank, description_check, text_score FROM best"

LAG_LOOKUP = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, lag_days, p_date FROM best"

AMOUNT_SIMILARITY = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, amount_bank, amount_check, amount_score FROM best"

CONFIDENCE_SCORE = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, text_score, p_date, amount_score, confidence_score FROM best"

CONFIDENCE_THRESHOLD = (
    f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, confidence_score FROM scored"
)

ATTACH_DATES = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, date_bank, date_check FROM matches WHERE phase = 'scored'"

ANOMALY_ANTI_JOIN = f"{RECONCILIATION_CTES} FROM anomalies"

MATCH_TYPE_LABEL = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, match_type FROM report"

REPORT_UNION = f"""{RECONCILIATION_CTES}
SELECT report.*, bank.txn_type AS type_bank, register.txn_type AS type_check, bank.balance, register.category,
       register.notes, text_score, seeds.lag_days
FROM report LEFT JOIN register USING (entry_id) LEFT JOIN bank USING (line_id)
LEFT JOIN scored USING (line_id) LEFT JOIN seeds USING (line_id)"""

REPORT_COLUMNS = (
    f"{RECONCILIATION_CTES} SELECT * EXCLUDE (line_id, entry_id) FROM report"
)

ID_SUFFIX = f"{RECONCILIATION_CTES} SELECT account_id, side, row_id, transaction_id[2:] AS numeric_id FROM ledger_rows"

ID_SUFFIX_JOIN = f"""{RECONCILIATION_CTES}
SELECT DISTINCT account_id, transaction_id_bank[2:] AS numeric_id, transaction_id_bank, transaction_id_check
FROM truth"""

PROPOSED_PAIRS = (
    f"{RECONCILIATION_CTES} SELECT {_TRANSACTION_ID_KEYS}, phase FROM matches"
)

MATCH_PAIRS = f"{RECONCILIATION_CTES} SELECT {_TRANSACTION_ID_KEYS} FROM matches"

DISTINCT_PAIRS = (
    f"{RECONCILIATION_CTES} SELECT DISTINCT {_TRANSACTION_ID_KEYS} FROM matches"
)

TRUE_POSITIVE_PAIRS = f"{RECONCILIATION_CTES} SELECT {_TRANSACTION_ID_KEYS} FROM matches INTERSECT SELECT {_TRANSACTION_ID_KEYS} FROM truth"

PRECISION_RECALL_F1 = f"""
SELECT *, {METRIC_COLUMNS}
FROM (SELECT coalesce(sum(COLUMNS('expected|proposed|correct')), 0)::BIGINT FROM ({MATCH_METRICS}))"""

SEED_DEFAULTS = f"{RECONCILIATION_CTES} SELECT {_PAIR_KEYS}, confidence_score, amount, amount_bank, amount_check FROM review"

FIRST_MATCH = f"""{RECONCILIATION_CTES}
SELECT {_PAIR_KEYS}, match_type, confidence_score FROM review QUALIFY line_id = min(line_id) OVER (PARTITION BY entry_id)"""

UNMATCHED_FLAG = (
    f"SELECT account_id, entry_id, is_anomaly FROM ({INSPECT_TRANSACTIONS})"
)

TRANSACTION_LABEL = f"SELECT account_id, entry_id, label FROM ({INSPECT_TRANSACTIONS})"

DISPLAY_COLUMNS = f"SELECT account_id, entry_id, confidence_text, bank_amount_text FROM ({INSPECT_TRANSACTIONS})"
