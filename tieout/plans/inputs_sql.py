"""Shared CTEs and SQL builders for the DuckDB equivalents of the queries.

These are naive reference implementations that score every pair within an account, so they only suit small datasets.
"""

from __future__ import annotations

METRIC_COLUMNS = """if(proposed = 0, 0, correct / proposed) AS precision,
            if(expected = 0, 0, correct / expected) AS recall,
            if(correct = 0, 0, 2 * correct / (proposed + expected)) AS f1"""

ID_SUFFIXES_MATCH = (
    "coalesce(transaction_id_bank[2:] = transaction_id_check[2:], false)"
)

PAIR_DETAIL_COLUMNS = "transaction_id_bank, transaction_id_check, date_bank, date_check, description_bank, description_check"


def txn_sign_sql(txn_type: str) -> str:
    """Build a SQL expression that returns 1 for credits, -1 for debits and null otherwise."""
    return f"""CASE WHEN regexp_full_match({txn_type}, '(?i)CREDIT|CR') THEN 1
                    WHEN regexp_full_match({txn_type}, '(?i)DEBIT|DR') THEN -1 END"""


def embeddings_sql(descriptions_sql: str) -> str:
    """Build a query that computes `known_words` and `embedding` for each distinct text in a single-column query."""
    return f"""
    WITH texts AS (SELECT DISTINCT coalesce(description, '') AS description FROM ({descriptions_sql}) t(description)),
    words AS (
        SELECT description, lower(unnest(regexp_extract_all(description, '[A-Za-z]+|[0-9]+'))) AS word FROM texts),
    known AS (SELECT description, word FROM words SEMI JOIN word_vectors USING (word)),
    axes AS (
        SELECT description, axis, count(known.word) AS known_words, coalesce(sum(embedding[axis]::DOUBLE), 0) AS value
        FROM texts LEFT JOIN known USING (description)
        LEFT JOIN word_vectors ON word_vectors.word = coalesce(known.word, '<empty>'), range(1, 65) r(axis)
        GROUP BY ALL),
    sums AS (
        SELECT description, known_words, list(value ORDER BY axis) AS vector, sqrt(sum(value * value)) AS norm
        FROM axes GROUP BY ALL)
    SELECT description, known_words::INT AS known_words, [if(norm = 0, 0, x / norm) FOR x IN vector] AS embedding
    FROM sums"""


def text_score_sql(
    pairs_relation: str,
    left: str = "description_bank",
    right: str = "description_check",
) -> str:
    """Build a query that adds `text_score`, the cosine similarity of two text expressions, to `pairs_relation`."""
    return f"""
    WITH compared AS (SELECT DISTINCT coalesce({left}, '') AS one, coalesce({right}, '') AS other FROM {pairs_relation}),
    vectors AS ({embeddings_sql("SELECT one FROM compared UNION SELECT other FROM compared")}),
    cosines AS MATERIALIZED (
        SELECT one, other, list_dot_product(u.embedding, v.embedding) AS text_score
        FROM compared JOIN vectors u ON u.description = one JOIN vectors v ON v.description = other)
    SELECT p.*, text_score FROM {pairs_relation} p
    JOIN cosines ON one = coalesce({left}, '') AND other = coalesce({right}, '')"""


def confidence_score_sql(pairs_relation: str, lags_relation: str = "lags") -> str:
    """Build a query that adds `p_date`, `amount_score` and `confidence_score` to pairs that have a `text_score`."""
    return f"""
    SELECT p.*, coalesce(l.p_date, 0) AS p_date,
           coalesce(greatest(0, 1 - abs(amount_bank::DECIMAL(28, 6) - amount_check)::DOUBLE / 10), 0) AS amount_score,
           round(0.6 * text_score + 0.3 * coalesce(l.p_date, 0) + 0.1 * amount_score, 9) AS confidence_score
    FROM {pairs_relation} p LEFT JOIN {lags_relation} l USING (account_id, lag_days)"""


def accepted_matches_sql(pairs_relation: str, lags_relation: str = "lags") -> str:
    """Build a query that selects each bank row's highest-scoring pair if it meets the confidence threshold."""
    return f"""
    SELECT * FROM ({confidence_score_sql(pairs_relation, lags_relation)}) WHERE confidence_score >= 0.5
    QUALIFY row_number() OVER (PARTITION BY account_id, line_id ORDER BY confidence_score DESC, entry_id) = 1"""


def lag_distribution_sql(pairs_relation: str, group_key: str = "account_id") -> str:
    return f"""
    SELECT {group_key}, lag_days, count(*) AS n, n / sum(n) OVER (PARTITION BY {group_key}) AS probability,
           n / max(n) OVER (PARTITION BY {group_key}) AS p_date
    FROM {pairs_relation} WHERE lag_days IS NOT NULL GROUP BY {group_key}, lag_days"""


def build_reconciliation_ctes(
    bank_sql: str, register_sql: str, lag_expr: str = "(b.txn_date - r.txn_date)::INT"
) -> str:
    """Build a WITH clause with a CTE for each step of reconciling the rows of `bank_sql` and `register_sql`."""
    return f"""
WITH bank AS ({bank_sql}),
register AS ({register_sql}),
ledger_rows AS (
    SELECT account_id, 'bank' AS side, line_id AS row_id, transaction_id, txn_date, description, amount, txn_type
    FROM bank
    UNION ALL
    SELECT account_id, 'register', entry_id, transaction_id, txn_date, description, amount, txn_type FROM register),
any_pair AS NOT MATERIALIZED (
    SELECT account_id, line_id, entry_id, {lag_expr} AS lag_days,
           b.transaction_id AS transaction_id_bank, r.transaction_id AS transaction_id_check,
           b.txn_date AS date_bank, r.txn_date AS date_check,
           b.description AS description_bank, r.description AS description_check,
           b.amount AS amount_bank, r.amount AS amount_check,
           b.txn_type AS type_bank, r.txn_type AS type_check, b.balance, r.category, r.notes
    FROM bank b JOIN register r USING (account_id)),
amounts AS (
    SELECT account_id, amount, count(*) FILTER (side = 'bank') AS bank_count,
           count(*) FILTER (side = 'register') AS register_count, bank_count = 1 AND register_count = 1 AS shared_unique
    FROM ledger_rows WHERE amount IS NOT NULL GROUP BY account_id, amount),
seed_amounts AS (SELECT account_id, amount FROM amounts WHERE shared_unique),
seeds AS (
    SELECT p.*, amount FROM any_pair p
    JOIN seed_amounts s ON s.account_id = p.account_id AND amount = amount_bank AND amount = amount_check),
residual AS (SELECT * FROM ledger_rows ANTI JOIN seed_amounts USING (account_id, amount)),
lags AS ({lag_distribution_sql("seeds")}),
residual_pairs AS NOT MATERIALIZED (
    SELECT account_id, b.row_id AS line_id, r.row_id AS entry_id, {lag_expr} AS lag_days,
           b.description AS description_bank, r.description AS description_check,
           b.amount AS amount_bank, r.amount AS amount_check
    FROM residual b JOIN residual r USING (account_id) WHERE b.side = 'bank' AND r.side = 'register'),
compared_pairs AS NOT MATERIALIZED ({text_score_sql("residual_pairs")}),
candidates AS NOT MATERIALIZED ({confidence_score_sql("compared_pairs")}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, line_id ORDER BY confidence_score DESC, entry_id) AS place
    FROM candidates QUALIFY place <= 3),
best AS (SELECT * FROM ranked WHERE place = 1),
scored AS ({accepted_matches_sql("compared_pairs")}),
matches AS (
    SELECT * FROM (
        SELECT account_id, line_id, entry_id, 'seed' AS phase, amount FROM seeds
        UNION ALL BY NAME
        SELECT account_id, line_id, entry_id, 'scored' AS phase, text_score, confidence_score FROM scored)
    JOIN any_pair USING (account_id, line_id, entry_id)),
anomalies AS (
    SELECT * FROM residual r WHERE NOT EXISTS (
        SELECT 1 FROM scored s WHERE s.account_id = r.account_id AND row_id = if(side = 'bank', line_id, entry_id))),
report AS (
    SELECT account_id, line_id, entry_id,
           if(phase = 'seed', 'Phase 1: Deterministic (Unique Amount)', 'Phase 2: ML Semantic Match') AS match_type,
           confidence_score, date_bank, date_check, amount,
           if(phase = 'seed', NULL, amount_bank) AS amount_bank, if(phase = 'seed', NULL, amount_check) AS amount_check,
           description_bank, description_check, transaction_id_bank, transaction_id_check
    FROM matches
    UNION ALL BY NAME
    SELECT account_id, row_id AS line_id, 'UNMATCHED ANOMALY (Bank Statement)' AS match_type, txn_date AS date_bank,
           amount AS amount_bank, description AS description_bank, transaction_id AS transaction_id_bank
    FROM anomalies WHERE side = 'bank'
    UNION ALL BY NAME
    SELECT account_id, row_id AS entry_id, 'UNMATCHED ANOMALY (Check Register)' AS match_type, txn_date AS date_check,
           amount AS amount_check, description AS description_check, transaction_id AS transaction_id_check
    FROM anomalies WHERE side = 'register'),
review AS (
    SELECT * REPLACE (if(phase = 'seed', 1.0::DOUBLE, confidence_score) AS confidence_score),
           if(phase = 'seed', 'Phase 1: Deterministic', 'Phase 2: ML Semantic') AS match_type
    FROM matches),
truth AS (SELECT * FROM any_pair WHERE transaction_id_bank[2:] = transaction_id_check[2:])
"""


SIGNED_AMOUNT = f"coalesce(CASE {txn_sign_sql('txn_type')} WHEN 1 THEN amount WHEN -1 THEN -amount END, 0)"

RECONCILIATION_CTES = build_reconciliation_ctes(
    "FROM bank_statements", "FROM check_register"
)
