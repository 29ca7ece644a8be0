"""DuckDB SQL equivalents of the queries in `upkeep`."""

from tieout.plans.inputs_sql import RECONCILIATION_CTES, build_reconciliation_ctes

_ENTRY_COLUMNS = "entry_id, account_id, transaction_id, txn_date, description, amount, txn_type, category, notes"

APPLY_REGISTER_EDITS = f"""
WITH deciding AS (
    FROM register_edits WHERE edit_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT {_ENTRY_COLUMNS}, edit_id AS last_edit_id FROM deciding WHERE edit_kind <> 'delete'
UNION ALL
SELECT {_ENTRY_COLUMNS}, NULL FROM check_register ANTI JOIN deciding USING (entry_id)"""

_EDITED_RECONCILIATION_CTES = build_reconciliation_ctes(
    "FROM bank_statements", APPLY_REGISTER_EDITS
)

INCREMENTAL_RECONCILE = f"""{_EDITED_RECONCILIATION_CTES},
touched AS (
    SELECT account_id FROM register_edits
    UNION SELECT account_id FROM check_register SEMI JOIN register_edits USING (entry_id))
SELECT account_id, line_id, entry_id, match_type, confidence_score, account_id IN (FROM touched) AS refreshed
FROM report"""

MATCH_CHANGES = f"""
SELECT account_id, line_id,
       CASE WHEN b.phase IS NULL THEN 'gained' WHEN a.phase IS NULL THEN 'lost'
            WHEN a.entry_id <> b.entry_id THEN 'rematched' ELSE 'phase_changed' END AS change_kind,
       coalesce(b.phase, 'unmatched') AS state_before, coalesce(a.phase, 'unmatched') AS state_after,
       b.entry_id AS entry_id_before, a.entry_id AS entry_id_after
FROM ({RECONCILIATION_CTES} FROM matches) b FULL JOIN ({_EDITED_RECONCILIATION_CTES} FROM matches) a USING (account_id, line_id)
WHERE state_before <> state_after OR entry_id_before <> entry_id_after"""

APPLY_REVIEW_DECISIONS = f"""{RECONCILIATION_CTES},
verdicts AS (
    SELECT d.* FROM review_decisions d JOIN any_pair USING (line_id, entry_id) WHERE verdict IN ('confirm', 'reject')
    QUALIFY row_number() OVER (PARTITION BY line_id, entry_id ORDER BY decided_at DESC, decision_id DESC) = 1),
confirmed AS (
    FROM verdicts WHERE verdict = 'confirm'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY decided_at DESC, decision_id DESC) = 1)
SELECT b.account_id, b.line_id, m.entry_id AS proposed_entry_id,
       coalesce(c.entry_id, if(r.verdict IS NULL, m.entry_id, NULL)) AS entry_id,
       CASE WHEN c.entry_id = m.entry_id THEN 'confirmed' WHEN c.entry_id IS NOT NULL THEN 'manual'
            WHEN r.verdict IS NOT NULL THEN 'rejected' WHEN m.entry_id IS NOT NULL THEN 'automatic'
            ELSE 'unmatched' END AS status,
       coalesce(c.decision_id, r.decision_id) AS decision_id
FROM bank b LEFT JOIN matches m USING (line_id) LEFT JOIN confirmed c USING (line_id)
LEFT JOIN verdicts r ON r.line_id = b.line_id AND r.entry_id = m.entry_id AND r.verdict = 'reject'"""

# Replace account_id with a composite (account, month) key so each month is reconciled independently.
_SELECT_WITH_MONTH_KEY = "SELECT * REPLACE ({'id': account_id, 'month': date_trunc('month', txn_date)::DATE} AS account_id)"

RECONCILE_BY_MONTH = f"""{build_reconciliation_ctes(f"{_SELECT_WITH_MONTH_KEY} FROM bank_statements", f"{_SELECT_WITH_MONTH_KEY} FROM check_register")}
SELECT account_id.id AS account_id, account_id.month AS month_start, line_id, entry_id, match_type, confidence_score
FROM report"""
