"""DuckDB SQL equivalents of the queries in `profiling`."""

from tieout.plans.inputs_sql import RECONCILIATION_CTES, SIGNED_AMOUNT

LEDGER_PROFILE = f"""{RECONCILIATION_CTES}
SELECT account_id, side, count(*) AS row_count, count(*) - count(transaction_id) AS null_ids,
       count(*) - count(txn_date) AS null_dates, count(*) - count(amount) AS null_amounts,
       count(*) FILTER (regexp_full_match(coalesce(description, ''), ' *')) AS blank_descriptions,
       count(DISTINCT transaction_id) AS distinct_ids, count(DISTINCT description) AS distinct_descriptions,
       count(DISTINCT amount) AS distinct_amounts, count(*) FILTER (copies = 1) AS singleton_amounts,
       singleton_amounts / row_count AS singleton_share, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM (SELECT *, count(amount) OVER (PARTITION BY account_id, side, amount) AS copies FROM ledger_rows)
GROUP BY account_id, side"""

DUPLICATE_TRANSACTION_IDS = f"""{RECONCILIATION_CTES}
SELECT side, account_id, transaction_id, count(*) AS row_count,
       count(DISTINCT (txn_date, description, amount)) AS versions,
       if(versions = 1, 'repeated_row', 'reused_id') AS finding, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ledger_rows WHERE transaction_id IS NOT NULL GROUP BY side, account_id, transaction_id HAVING row_count > 1"""

BALANCE_BREAKS = f"""
WITH lines AS (
    SELECT account_id, line_id, balance, {SIGNED_AMOUNT} AS movement,
           max(line_id) FILTER (balance IS NOT NULL) OVER earlier AS anchor_line_id,
           last_value(balance IGNORE NULLS) OVER earlier AS anchor
    FROM bank_statements
    WINDOW earlier AS (PARTITION BY account_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
expected AS (
    SELECT account_id, line_id, anchor_line_id, balance,
           (coalesce(anchor, opening_balance)
            + sum(movement) OVER (PARTITION BY account_id, anchor_line_id))::DECIMAL(28, 2) AS expected_balance
    FROM lines LEFT JOIN accounts USING (account_id))
SELECT *, (balance - expected_balance)::DECIMAL(28, 2) AS gap FROM expected WHERE balance <> expected_balance"""
