"""DuckDB SQL equivalents of the queries in `matching`."""

from tieout.plans.inputs_sql import (
    PAIR_DETAIL_COLUMNS,
    RECONCILIATION_CTES,
    accepted_matches_sql,
    lag_distribution_sql,
    text_score_sql,
)

SCORED_MATCH = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, entry_id, {PAIR_DETAIL_COLUMNS}, amount_bank, amount_check,
       text_score, p_date, amount_score, confidence_score
FROM (SELECT account_id, line_id, entry_id, text_score, p_date, amount_score, confidence_score FROM scored)
JOIN any_pair USING (account_id, line_id, entry_id)"""

_DESCRIPTIONS_WITHOUT_DIGITS = [
    f"regexp_replace(description_{side}, '[0-9]', ' ', 'g')"
    for side in ("bank", "check")
]

NORMALIZED_TEXT_MATCH = f"""{RECONCILIATION_CTES},
cleaned AS ({text_score_sql("residual_pairs", *_DESCRIPTIONS_WITHOUT_DIGITS)})
SELECT n.account_id, line_id, n.entry_id, n.text_score, n.confidence_score,
       CASE WHEN s.entry_id IS NULL THEN 'new' WHEN s.entry_id = n.entry_id THEN 'same' ELSE 'changed' END AS versus_raw
FROM ({accepted_matches_sql("cleaned")}) n LEFT JOIN scored s USING (line_id)"""

TRIGRAM_MATCH = f"""{RECONCILIATION_CTES},
grams AS (
    SELECT text, ' ' || lower(trim(regexp_replace(text, '[^A-Za-z0-9]+', ' ', 'g'))) || ' ' AS padded,
           list_distinct([padded[i:i + 2] FOR i IN range(1, length(padded) - 1)]) AS trigrams
    FROM (SELECT DISTINCT coalesce(description, '') AS text FROM residual)),
overlap AS MATERIALIZED (
    SELECT one, other,
           len(list_intersect(u.trigrams, v.trigrams))
               / sqrt(greatest(len(u.trigrams) * len(v.trigrams), 1)) AS text_score
    FROM (SELECT DISTINCT coalesce(description_bank, '') AS one, coalesce(description_check, '') AS other
          FROM residual_pairs)
    JOIN grams u ON u.text = one JOIN grams v ON v.text = other),
spelled AS (
    SELECT p.*, text_score FROM residual_pairs p
    JOIN overlap ON one = coalesce(description_bank, '') AND other = coalesce(description_check, ''))
SELECT account_id, line_id, entry_id, text_score, confidence_score FROM ({accepted_matches_sql("spelled")})"""

POOLED_LAG_MATCH = f"""{RECONCILIATION_CTES},
pools AS ({lag_distribution_sql("seeds JOIN accounts USING (account_id)", "bank_code")}),
borrowed AS (
    SELECT account_id, lag_days, p_date FROM accounts a JOIN pools USING (bank_code)
    WHERE (SELECT count(lag_days) FROM seeds s WHERE s.account_id = a.account_id) <= 10),
used AS (FROM borrowed UNION ALL SELECT account_id, lag_days, p_date FROM lags ANTI JOIN borrowed USING (account_id))
SELECT account_id, line_id, entry_id,
       if(account_id IN (SELECT account_id FROM borrowed), 'bank', 'account') AS lag_source,
       p_date, confidence_score
FROM ({accepted_matches_sql("compared_pairs", "used")})"""


def _self_training_step_sql(matches_relation: str) -> str:
    training_pairs_sql = f"(SELECT account_id, lag_days FROM seeds UNION ALL SELECT account_id, lag_days FROM {matches_relation})"
    return accepted_matches_sql(
        "compared_pairs", f"({lag_distribution_sql(training_pairs_sql)})"
    )


SELF_TRAINING_MATCH = f"""{RECONCILIATION_CTES},
once AS ({_self_training_step_sql("scored")}),
twice AS ({_self_training_step_sql("once")}),
thrice AS ({_self_training_step_sql("twice")})
SELECT t.account_id, line_id, t.entry_id, t.p_date, t.confidence_score, s.entry_id AS first_entry_id
FROM thrice t LEFT JOIN scored s USING (line_id)"""

_SUBSET_SUM_CTES = f"""{RECONCILIATION_CTES},
parts AS MATERIALIZED (
    SELECT account_id, line_id, amount_bank, description_bank, entry_id, amount_check::DECIMAL(28, 2) AS part,
           coalesce(description_check, '') AS text
    FROM residual_pairs p
    WHERE amount_check > 0 AND amount_bank > 0 AND lag_days BETWEEN 0 AND 5
      AND NOT EXISTS (SELECT 1 FROM register r WHERE r.account_id = p.account_id AND r.amount = amount_bank)),
solutions AS (
    SELECT a.account_id, line_id, a.amount_bank AS amount, a.description_bank,
           [a.entry_id, b.entry_id] AS entry_ids, concat_ws(' ', a.text, b.text) AS combined_description
    FROM parts a JOIN parts b USING (line_id) WHERE a.entry_id < b.entry_id AND b.part = a.amount_bank - a.part
    UNION ALL
    SELECT a.account_id, line_id, a.amount_bank, a.description_bank,
           [a.entry_id, b.entry_id, c.entry_id], concat_ws(' ', a.text, b.text, c.text)
    FROM parts a JOIN parts b USING (line_id) JOIN parts c USING (line_id)
    WHERE a.entry_id < b.entry_id AND b.entry_id < c.entry_id AND c.part = a.amount_bank - a.part - b.part),
chosen AS MATERIALIZED (
    FROM solutions QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY len(entry_ids), entry_ids) = 1),
sums AS ({text_score_sql("chosen", right="combined_description")})"""

SUBSET_SUM_MATCH = f"""{_SUBSET_SUM_CTES}
SELECT account_id, line_id, amount, len(entry_ids)::INT AS entry_count, entry_ids, combined_description,
       round(text_score, 9) AS text_score
FROM sums"""

RECONCILE_WITH_SUMS = f"""{_SUBSET_SUM_CTES},
claims AS (
    SELECT account_id, line_id, unnest(entry_ids) AS entry_id FROM sums WHERE round(text_score, 9) >= 0.166666667),
disputed AS (SELECT line_id FROM claims QUALIFY count(*) OVER (PARTITION BY entry_id) > 1),
settled AS (FROM claims ANTI JOIN disputed USING (line_id)),
free AS (FROM compared_pairs ANTI JOIN settled USING (line_id) ANTI JOIN settled USING (entry_id)),
pairs AS (
    SELECT account_id, line_id, entry_id, 'seed' AS phase, NULL::DOUBLE AS confidence_score FROM seeds
    UNION ALL SELECT *, 'sum', NULL FROM settled
    UNION ALL SELECT account_id, line_id, entry_id, 'scored', confidence_score FROM ({accepted_matches_sql("free")}))
FROM pairs
UNION ALL SELECT account_id, line_id, NULL, 'bank_anomaly', NULL FROM bank ANTI JOIN pairs USING (line_id)
UNION ALL SELECT account_id, NULL, entry_id, 'register_anomaly', NULL FROM register ANTI JOIN pairs USING (entry_id)"""

CROSS_ACCOUNT_MATCH = f"""{RECONCILIATION_CTES},
lone AS (
    SELECT * FROM anomalies JOIN accounts USING (account_id)
    QUALIFY count(*) OVER (PARTITION BY owner_id, side, amount) = 1)
SELECT owner_id, b.row_id AS line_id, r.row_id AS entry_id, b.account_id AS account_id_bank,
       r.account_id AS account_id_check, amount, (b.txn_date - r.txn_date)::INT AS lag_days
FROM lone b JOIN lone r USING (owner_id, amount)
WHERE b.side = 'bank' AND r.side = 'register' AND b.account_id <> r.account_id"""
