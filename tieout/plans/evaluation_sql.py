"""DuckDB SQL equivalents of the queries in `evaluation`."""

from tieout.plans.inputs_sql import (
    ID_SUFFIXES_MATCH,
    METRIC_COLUMNS,
    RECONCILIATION_CTES,
    accepted_matches_sql,
    lag_distribution_sql,
    confidence_score_sql,
    text_score_sql,
)

_ID_PAIR = "(account_id, transaction_id_bank, transaction_id_check)"
_PAIR_COUNTS = f"count(DISTINCT {_ID_PAIR}) AS proposed, count(DISTINCT {_ID_PAIR}) FILTER ({ID_SUFFIXES_MATCH}) AS correct"

_COUNTS = f"""{RECONCILIATION_CTES},
found AS (
    SELECT account_id, {_PAIR_COUNTS}, count(amount) AS seeds, count(confidence_score) AS scored_matches
    FROM matches GROUP BY account_id),
counts AS (
    SELECT account_id, expected, coalesce(COLUMNS('proposed|correct|seeds|scored_matches'), 0)
    FROM (SELECT account_id, count(*) FILTER (side = 'bank') AS expected FROM ledger_rows GROUP BY ALL)
    LEFT JOIN found USING (account_id))"""


def _format_percent_sql(numerator: str, denominator: str) -> str:
    return f"(coalesce((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0), 0) * 0.01)::VARCHAR || '%'"


def _overall_counts_sql(scored_relation: str) -> str:
    """Build a single-row query of overall match counts across all seeds and `scored_relation`."""
    return f"""
    SELECT count(*) FILTER (is_scored) AS scored_matches, (SELECT count(*) FROM bank) AS expected, {_PAIR_COUNTS}
    FROM (SELECT account_id, line_id, entry_id, false AS is_scored FROM seeds
          UNION ALL SELECT account_id, line_id, entry_id, true FROM {scored_relation})
    JOIN any_pair USING (account_id, line_id, entry_id)"""


def _seed_limit_counts_sql(seed_limit: int) -> str:
    limited_seeds_sql = f"""(FROM seeds WHERE lag_days IS NOT NULL
                       QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY line_id) <= {seed_limit})"""
    scored_sql = accepted_matches_sql(
        "compared_pairs", f"({lag_distribution_sql(limited_seeds_sql)})"
    )
    return f"SELECT '{seed_limit}' AS seed_limit, * FROM ({_overall_counts_sql(f'({scored_sql})')})"


ANSWER_KEY = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, entry_id, transaction_id_bank, transaction_id_bank[2:] AS numeric_id, transaction_id_check
FROM truth"""

MATCH_METRICS = f"""{_COUNTS}
SELECT account_id, expected, proposed, correct, {METRIC_COLUMNS},
       {_format_percent_sql("correct", "proposed")} AS precision_text, {_format_percent_sql("correct", "expected")} AS recall_text,
       {_format_percent_sql("2 * correct", "(proposed + expected)")} AS f1_text
FROM counts"""

PORTFOLIO_METRICS = f"""{_COUNTS},
groups AS (
    SELECT CASE grouping(bank_code, account_kind)
               WHEN 0 THEN 'bank_kind' WHEN 1 THEN 'bank' ELSE 'all' END AS group_level,
           bank_code, account_kind, count(*) AS account_count,
           sum(seeds)::BIGINT AS seeds, sum(scored_matches)::BIGINT AS scored_matches,
           sum(expected)::BIGINT AS expected,
           sum(proposed)::BIGINT AS proposed, sum(correct)::BIGINT AS correct, avg(f1) AS mean_account_f1
    FROM (SELECT *, {METRIC_COLUMNS} FROM counts) LEFT JOIN accounts USING (account_id)
    GROUP BY ROLLUP (bank_code, account_kind) HAVING count(*) > 0)
SELECT * EXCLUDE (mean_account_f1), {METRIC_COLUMNS}, mean_account_f1 FROM groups"""

PAIR_OUTCOMES = f"""{RECONCILIATION_CTES}
SELECT account_id, transaction_id_bank, transaction_id_check,
       CASE WHEN count(phase) = 0 THEN 'missed' WHEN count(phase) = count(*) THEN 'wrong' ELSE 'correct' END AS outcome,
       count(phase) AS times_proposed
FROM (FROM matches UNION ALL BY NAME FROM truth) GROUP BY ALL"""

RECALL_BY_CATEGORY = f"""{RECONCILIATION_CTES}
SELECT t.category, count(*) AS true_pairs, count(*) FILTER (phase = 'seed') AS found_by_amount,
       count(*) FILTER (phase = 'scored') AS found_by_score, count(*) FILTER (phase IS NULL) AS missed,
       count(phase) / count(*) AS found_share
FROM truth t LEFT JOIN matches USING (line_id, entry_id) GROUP BY ALL"""

MISS_REASONS = f"""{RECONCILIATION_CTES},
missed AS MATERIALIZED (FROM truth ANTI JOIN matches USING (line_id, entry_id)),
explained AS ({confidence_score_sql(f"({text_score_sql('missed')})")})
SELECT t.account_id, line_id, t.entry_id,
       CASE WHEN phase = 'seed' OR t.entry_id IN (SELECT entry_id FROM seeds) THEN 'seeded_elsewhere'
            WHEN t.confidence_score < 0.5 THEN 'below_threshold'
            WHEN t.confidence_score = m.confidence_score THEN 'lost_tie' ELSE 'outscored' END AS reason,
       t.confidence_score AS true_confidence, m.entry_id AS chosen_entry_id
FROM explained t LEFT JOIN matches m USING (line_id)"""

THRESHOLD_SWEEP = f"""{RECONCILIATION_CTES},
proposals AS MATERIALIZED (
    SELECT account_id, transaction_id_bank, transaction_id_check, confidence_score
    FROM (SELECT account_id, line_id, entry_id, NULL AS confidence_score FROM seeds
          UNION ALL SELECT account_id, line_id, entry_id, confidence_score FROM best)
    JOIN any_pair USING (account_id, line_id, entry_id)),
counts AS (
    SELECT step::INT AS threshold_percent, count(confidence_score) AS scored_matches,
           (SELECT count(*) FROM bank) AS expected,
           count(DISTINCT {_ID_PAIR}) FILTER (account_id IS NOT NULL) AS proposed,
           count(DISTINCT {_ID_PAIR}) FILTER ({ID_SUFFIXES_MATCH}) AS correct
    FROM range(5, 101, 5) r(step) LEFT JOIN proposals ON coalesce(confidence_score, 1) >= step / 100 GROUP BY step)
SELECT *, {METRIC_COLUMNS} FROM counts"""

SEED_LEARNING_CURVE = f"""{RECONCILIATION_CTES}
SELECT *, {METRIC_COLUMNS} FROM (
    {_seed_limit_counts_sql(0)} UNION ALL {_seed_limit_counts_sql(10)} UNION ALL {_seed_limit_counts_sql(100)}
    UNION ALL SELECT 'all', * FROM ({_overall_counts_sql("scored")}))"""

CROSS_VALIDATED_WEIGHTS = f"""{RECONCILIATION_CTES},
grid AS (SELECT [t, d, 10 - t - d]::INT[] AS w FROM range(1, 9) a(t), range(1, 9) b(d) WHERE t + d < 10),
winners AS (
    SELECT w, account_id, line_id, arg_min(entry_id, (-score, entry_id)) AS entry_id
    FROM (SELECT *, round(w[1] / 10 * text_score + w[2] / 10 * p_date + w[3] / 10 * amount_score, 9) AS score
          FROM candidates, grid)
    WHERE score >= 0.5 GROUP BY ALL
    UNION ALL
    SELECT w, account_id, line_id, entry_id FROM seeds, grid),
found AS (
    SELECT w, (account_id % 5 + 5) % 5 AS fold, {_PAIR_COUNTS}
    FROM winners JOIN any_pair USING (account_id, line_id, entry_id) GROUP BY ALL),
folds AS (
    SELECT w, fold, coalesce(correct, 0) AS hits,
           coalesce(proposed, 0) + (SELECT count(*) FROM bank WHERE (account_id % 5 + 5) % 5 = fold) AS size
    FROM (FROM grid, range(5) f(fold)) LEFT JOIN found USING (w, fold)),
trials AS (
    SELECT fold::INT AS fold, w[1] AS text_tenths, w[2] AS date_tenths, w[3] AS amount_tenths,
           2 * (sum(hits) OVER same - hits) / greatest(sum(size) OVER same - size, 1) AS train_f1,
           2 * hits / greatest(size, 1) AS test_f1,
           max(test_f1) FILTER (w = [6, 3, 1]) OVER (PARTITION BY fold) AS default_test_f1
    FROM folds WINDOW same AS (PARTITION BY w))
FROM trials
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY train_f1 DESC, text_tenths DESC, date_tenths DESC) = 1"""

CALIBRATE_CONFIDENCE = f"""{RECONCILIATION_CTES},
levels AS MATERIALIZED (
    SELECT floor(confidence_score::DECIMAL(12, 9) * 100)::INT AS confidence_percent, count(*) AS pairs,
           count(*) FILTER ({ID_SUFFIXES_MATCH}) AS correct
    FROM best JOIN any_pair USING (account_id, line_id, entry_id)
    WHERE transaction_id_bank IS NOT NULL AND transaction_id_check IS NOT NULL GROUP BY ALL),
stretches AS (
    SELECT a.confidence_percent AS low, b.confidence_percent AS high, sum(x.correct) / sum(x.pairs) AS share
    FROM levels a, levels b, levels x WHERE x.confidence_percent BETWEEN a.confidence_percent AND b.confidence_percent
    GROUP BY ALL)
SELECT confidence_percent, pairs, correct, max(least_share) AS probability
FROM (SELECT levels.*, low, min(share) AS least_share
      FROM levels JOIN stretches ON confidence_percent BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL"""
