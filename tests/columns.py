"""Column pruning helpers: list the ledger columns each query needs and corrupt the others in a copy of the data."""

from __future__ import annotations

import shutil
from collections.abc import Collection
from pathlib import Path

import pyarrow.parquet as pq

from tieout.plans.inputs import LEDGER_TABLES

_FULL_ROW_QUERIES = "unique_amount_match review_table report_union apply_register_edits"
_UNIONED_ROW_QUERIES = "seed_semi_join residual_anti_join anomaly_anti_join"

# Allowlist of the queries that may read each column.
QUERIES_BY_COLUMN = {
    "transaction_id": f"""
        {_FULL_ROW_QUERIES} {_UNIONED_ROW_QUERIES} reconcile pretrained_reconcile audit_report csv_report_sink report_columns
        inspect_transactions lookup_by_id transaction_label residual_rows scored_match side_columns answer_key id_suffix
        id_suffix_join match_metrics portfolio_metrics pair_outcomes recall_by_category miss_reasons threshold_sweep
        seed_learning_curve cross_validated_weights calibrate_confidence proposed_pairs match_pairs distinct_pairs
        true_positive_pairs precision_recall_f1 ledger_profile duplicate_transaction_ids stream_dedup_bank_feed""",
    "txn_type": f"""
        {_FULL_ROW_QUERIES} {_UNIONED_ROW_QUERIES} suspect_seeds reconciliation_proof month_end_outstanding balance_breaks
        stream_daily_totals stream_dedup_bank_feed""",
    "balance": f"{_FULL_ROW_QUERIES} balance_breaks stream_dedup_bank_feed",
    "category": f"{_FULL_ROW_QUERIES} lag_by_category recall_by_category predict_category",
    "notes": _FULL_ROW_QUERIES,
}

# Queries that do not need the `description` column.
QUERIES_WITHOUT_TEXT = """
    amount_frequency singleton_amounts shared_unique_amounts seed_equi_join windowed_seed_match ambiguity_groups
    lag_distribution lag_days lag_histogram lag_peak_normalize lag_sort lag_by_category lag_drift answer_key id_suffix
    id_suffix_join balance_breaks dominant_amounts stream_unique_amount_match stream_lag_model stream_uncleared_entries
    stream_daily_totals""".split()


def copy_with_unused_columns_corrupted(
    data_dir: str, output_dir: Path, query_name: str
) -> str:
    """Copy the tables to `output_dir` and corrupt the ledger columns the query does not need, so reading them fails."""
    unused_columns = [
        column
        for column, queries in QUERIES_BY_COLUMN.items()
        if query_name not in queries.split()
    ]
    shutil.copytree(data_dir, output_dir, dirs_exist_ok=True)
    for table in LEDGER_TABLES:
        for path in output_dir.glob(f"{table}.parquet/*.parquet"):
            corrupt_parquet_columns(
                path,
                unused_columns + ["description"] * (query_name in QUERIES_WITHOUT_TEXT),
            )
    return str(output_dir)


def corrupt_parquet_columns(path: Path, columns: Collection[str] | None = None) -> None:
    """Deliberately overwrite the Parquet pages of `columns` (all by default), leaving the footer and indexes intact."""
    metadata = pq.read_metadata(path)
    with path.open("r+b") as file:
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                if columns is None or chunk.path_in_schema in columns:
                    file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
                    file.write(b"\xff" * chunk.total_compressed_size)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
