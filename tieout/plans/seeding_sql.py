"""DuckDB SQL equivalents of the queries in `seeding`."""

from tieout.plans.inputs_sql import PAIR_DETAIL_COLUMNS, RECONCILIATION_CTES

UNIQUE_AMOUNT_MATCH = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, entry_id, amount, {PAIR_DETAIL_COLUMNS}, type_bank, type_check, balance, category, notes, lag_days
FROM seeds"""

RESIDUAL_ROWS = f"""{RECONCILIATION_CTES}
SELECT side, row_id, account_id, transaction_id, txn_date, description, amount,
       CASE WHEN amount IS NULL THEN 'null_amount'
            WHEN if(side = 'bank', register_count, bank_count) = 0 THEN 'absent_from_other'
            ELSE 'repeated_amount' END AS reason
FROM residual LEFT JOIN amounts USING (account_id, amount)"""

AMOUNT_FREQUENCY = f"{RECONCILIATION_CTES} SELECT * FROM amounts"

WINDOWED_SEED_MATCH = f"""{RECONCILIATION_CTES}
SELECT account_id, line_id, entry_id, amount_bank AS amount, lag_days
FROM residual_pairs WHERE amount_bank = amount_check AND lag_days BETWEEN 0 AND 5
QUALIFY count(*) OVER (PARTITION BY line_id) = 1 AND count(*) OVER (PARTITION BY entry_id) = 1"""

AMBIGUITY_GROUPS = f"""{RECONCILIATION_CTES},
links AS MATERIALIZED (
    SELECT account_id, line_id, entry_id FROM residual_pairs
    WHERE abs(amount_bank::DECIMAL(28, 2) - amount_check) <= 0.05 AND lag_days BETWEEN 0 AND 5),
rivals AS MATERIALIZED (SELECT DISTINCT a.line_id, b.line_id AS rival FROM links a JOIN links b USING (entry_id)),
grouped AS (
    WITH RECURSIVE reach AS (
        SELECT line_id, line_id AS origin FROM rivals GROUP BY line_id HAVING line_id = min(rival)
        UNION
        SELECT rival, origin FROM reach JOIN rivals USING (line_id))
    SELECT line_id, min(origin) AS group_id FROM reach GROUP BY ALL),
members AS (
    SELECT 'bank' AS side, line_id AS row_id, account_id, group_id FROM links JOIN grouped USING (line_id)
    UNION
    SELECT 'register', entry_id, account_id, group_id FROM links JOIN grouped USING (line_id))
SELECT *, count(*) FILTER (side = 'bank') OVER g AS bank_rows,
       count(*) FILTER (side = 'register') OVER g AS register_rows
FROM members WINDOW g AS (PARTITION BY group_id)"""

LAG_DISTRIBUTION = f"{RECONCILIATION_CTES} SELECT * FROM lags"

LAG_BY_CATEGORY = f"""{RECONCILIATION_CTES},
groups AS (
    SELECT bank_code, category, count(*) AS seeds, list(lag_days ORDER BY lag_days) AS days
    FROM seeds LEFT JOIN accounts USING (account_id) WHERE lag_days IS NOT NULL GROUP BY ALL)
SELECT bank_code, category, seeds, days[1] AS min_lag, days[(seeds * 50 + 99) // 100] AS median_lag,
       days[(seeds * 95 + 99) // 100] AS p95_lag, days[-1] AS max_lag, list_avg(days) AS mean_lag
FROM groups"""

LAG_DRIFT = f"""{RECONCILIATION_CTES},
counts AS (
    SELECT bank_code, date_trunc('month', date_bank)::DATE AS month_start, lag_days, count(*) AS n
    FROM seeds LEFT JOIN accounts USING (account_id) WHERE lag_days IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY bank_code, month_start) AS share FROM counts),
months AS (
    SELECT bank_code, month_start, sum(n)::BIGINT AS seeds, first(lag_days ORDER BY n DESC, lag_days) AS modal_lag,
           lag(month_start) OVER (PARTITION BY bank_code ORDER BY month_start) AS previous_month
    FROM counts GROUP BY bank_code, month_start),
moves AS (
    SELECT m.*, lag_days, abs(sum(if(s.month_start = m.month_start, share, -share))) AS move
    FROM months m JOIN shares s
      ON s.bank_code IS NOT DISTINCT FROM m.bank_code AND s.month_start IN (m.month_start, m.previous_month)
    GROUP BY ALL)
SELECT bank_code, month_start, seeds, modal_lag, previous_month,
       round(sum(move) FILTER (previous_month IS NOT NULL) / 2, 9) AS drift
FROM moves GROUP BY ALL"""
