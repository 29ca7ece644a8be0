"""DuckDB SQL equivalents of the queries in `uploads`."""

from tieout.plans.inputs_sql import PAIR_DETAIL_COLUMNS, build_reconciliation_ctes


def csv_field_sql(name: str) -> str:
    return f"[f FOR f IN [fields[list_position(header, '{name}')]] IF f NOT IN ('', 'N/A', 'NULL', 'None')][1]"


def _parse_amount_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast({expr} AS DECIMAL(18, 2)), NULL)"


UPLOAD_SCAN_CTES = rf"""
WITH files AS (
    SELECT upload_id, 'bank' AS side, bank_csv AS content FROM ledger_uploads
    UNION ALL SELECT upload_id, 'register', register_csv FROM ledger_uploads),
split AS (
    SELECT upload_id, side, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (SELECT *, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
          FROM files)),
parsed AS MATERIALIZED (
    SELECT upload_id, side, record_no,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM split),
headers AS (
    SELECT upload_id, side, fields AS header FROM parsed
    WHERE record_no = 0 AND list_has_all(fields, ['transaction_id', 'date', 'description', 'amount'])),
records AS MATERIALIZED (
    SELECT upload_id, side, record_no::INT AS record_no, account_id,
           {csv_field_sql("transaction_id")} AS transaction_id,
           if(regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') AND day >= '0001', try_cast(day AS DATE), NULL) AS txn_date,
           {csv_field_sql("description")} AS description, {_parse_amount_sql("figure")} AS amount,
           {csv_field_sql("type")} AS txn_type,
           {_parse_amount_sql("printed")} AS balance, {csv_field_sql("category")} AS category, {csv_field_sql("notes")} AS notes,
           CASE WHEN len(fields) > len(header) THEN 'surplus_fields'
                WHEN day IS NOT NULL AND txn_date IS NULL THEN 'bad_date'
                WHEN figure IS NOT NULL AND amount IS NULL THEN 'bad_amount' END AS problem
    FROM (SELECT *, {csv_field_sql("date")} AS day, {csv_field_sql("amount")} AS figure, {csv_field_sql("balance")} AS printed
          FROM parsed JOIN headers USING (upload_id, side) WHERE record_no > 0)
    JOIN ledger_uploads USING (upload_id)),
statuses AS (
    SELECT upload_id, u.account_id,
           CASE WHEN any_value(bank_csv IS NULL OR register_csv IS NULL) THEN 'missing_file'
                WHEN (SELECT count(*) FROM headers h WHERE h.upload_id = u.upload_id) < 2 THEN 'missing_column'
                WHEN count(problem) > 0 THEN 'bad_records' ELSE 'accepted' END AS status,
           count(*) FILTER (side = 'bank') AS bank_records, count(*) FILTER (side = 'register') AS register_records,
           count(problem) AS bad_records
    FROM ledger_uploads u LEFT JOIN records USING (upload_id) GROUP BY upload_id, u.account_id),
accepted AS (SELECT upload_id, u.account_id, uploaded_at FROM ledger_uploads u JOIN statuses USING (upload_id)
             WHERE status = 'accepted')"""


def _ledger(side: str, id_column: str) -> str:
    return f"""SELECT * REPLACE (upload_id AS account_id), record_no AS {id_column}
               FROM records SEMI JOIN accepted USING (upload_id) WHERE side = '{side}'"""


# Use upload_id as account_id so each upload is reconciled independently.
_UPLOAD_RECONCILIATION_CTES = build_reconciliation_ctes(
    _ledger("bank", "line_id"), _ledger("register", "entry_id")
)
RENAMED_UPLOAD_COLUMNS = "* RENAME (account_id AS upload_id, line_id AS bank_record_no, entry_id AS register_record_no)"

CSV_SCAN = f"{UPLOAD_SCAN_CTES} SELECT * FROM records"

UPLOAD_VALIDATION = f"{UPLOAD_SCAN_CTES} SELECT * FROM statuses"

EXACT_RECORDS_CTE = f"""
exact AS (
    SELECT upload_id, account_id, side, r.record_no, txn_date, {csv_field_sql("amount")}::DECIMAL(28, 6) AS amount,
           [{{'name': header[i], 'value': if(fields[i] IN ('', 'N/A', 'NULL', 'None'), NULL, fields[i])}}
            FOR i IN range(1, len(header) + 1)
            IF header[i] NOT IN ('transaction_id', 'date', 'description', 'amount')] AS extra
    FROM records r SEMI JOIN accepted USING (upload_id)
    JOIN parsed USING (upload_id, side, record_no) JOIN headers USING (upload_id, side))"""

SEED_CSV_FILES = f"""{UPLOAD_SCAN_CTES}, {EXACT_RECORDS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY upload_id, side, amount) AS n FROM exact)
SELECT coalesce(b.upload_id, r.upload_id) AS upload_id, coalesce(b.account_id, r.account_id) AS account_id,
       b.record_no AS bank_record_no, r.record_no AS register_record_no, coalesce(b.amount, r.amount) AS amount,
       (b.txn_date - r.txn_date)::INT AS lag_days, b.extra AS extra_bank, r.extra AS extra_check
FROM (FROM counted WHERE side = 'bank') b FULL JOIN (FROM counted WHERE side = 'register') r
    ON b.upload_id = r.upload_id AND b.amount = r.amount AND b.n = 1 AND r.n = 1"""

RECONCILE_CSV_FILES = f"""{UPLOAD_SCAN_CTES}
SELECT upload_id, account_id, r.* EXCLUDE (upload_id)
FROM accepted JOIN ({_UPLOAD_RECONCILIATION_CTES} SELECT {RENAMED_UPLOAD_COLUMNS} FROM report) r USING (upload_id)"""

REVIEW_UPLOADS = f"""{UPLOAD_SCAN_CTES}
SELECT account_id, upload_id, bank_record_no, register_record_no, match_type, confidence_score, {PAIR_DETAIL_COLUMNS},
       amount_bank, amount_check
FROM (FROM accepted QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY uploaded_at DESC, upload_id DESC) = 1)
JOIN ({_UPLOAD_RECONCILIATION_CTES} SELECT {RENAMED_UPLOAD_COLUMNS} FROM review) USING (upload_id)"""

MERGE_UPLOADED_LEDGERS = f"""{UPLOAD_SCAN_CTES}
SELECT account_id, side, transaction_id, txn_date, description, amount, txn_type, upload_id,
       count(*) OVER same_id AS times_seen
FROM records JOIN accepted USING (upload_id, account_id) WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY account_id, side, transaction_id)
QUALIFY row_number() OVER (same_id ORDER BY uploaded_at DESC, upload_id DESC, record_no DESC) = 1"""
