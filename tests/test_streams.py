"""Test that final streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest

from tests import made_up
from tests.compare import assert_equals_sql, sql_of
from tests.conditions import stopped_before
from tieout.plans import inputs, streams, streams_sql
from tieout.sources.tables import stream_table
from tieout.streaming.feeds import EmbeddingStream
from tieout.streaming.matching import ProposalStream

pytestmark = pytest.mark.concurrent

BANK_FEED = ("bank_statements",)
BOTH_FEEDS = ("bank_statements", "check_register")


@pytest.mark.parametrize(
    "query, feeds, last_table",
    [
        (streams.stream_reconcile, BOTH_FEEDS, "report"),
        (streams.stream_reconcile_uploads, ("ledger_uploads",), "summaries"),
        (streams.stream_scored_match, BANK_FEED, "proposals"),
        (streams.stream_unique_amount_match, BOTH_FEEDS, "seeds"),
        (streams.stream_lag_model, BOTH_FEEDS, "lags"),
        (streams.stream_uncleared_entries, BOTH_FEEDS, "uncleared"),
        (streams.stream_daily_totals, BOTH_FEEDS, "totals"),
        (streams.stream_dedup_bank_feed, BANK_FEED, "ledger"),
        (streams.stream_embedding_store, BANK_FEED, "embeddings"),
    ],
)
def test_stream_matches_batch_result_after_failure_recovery(
    spark, odd_dir, tmp_path, query, feeds, last_table
):
    tables = made_up.generate_edge_case_tables(seed=1)
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")

    def write_input_batch(part: int) -> None:
        made_up.write_tables(
            data_dir, {name: tables[name][part::3] for name in feeds}, part
        )

    made_up.write_tables(
        data_dir, {name: rows for name, rows in tables.items() if name not in feeds}
    )
    if query is streams.stream_scored_match:
        freeze_lag_model(spark, odd_dir, output_dir)
    write_input_batch(0)
    query(spark, str(data_dir), output_dir)
    write_input_batch(1)
    with stopped_before(tmp_path / "output" / last_table):
        query(spark, str(data_dir), output_dir)
    write_input_batch(2)
    result_df = query(spark, str(data_dir), output_dir)
    sql = sql_of(query)
    if query is streams.stream_dedup_bank_feed:
        result_df = result_df.drop("line_id")
        sql = f"SELECT * EXCLUDE (line_id) FROM ({sql})"
    assert_equals_sql(result_df, odd_dir, sql)


def freeze_lag_model(spark, data_dir: str, output_dir: str) -> None:
    """Persist the lag model fitted on the full ledgers so that the proposal stream reuses it."""
    run = inputs.reconciliation(spark, data_dir)
    ProposalStream(spark, output_dir, run.ledgers.register, run.lags, run.model)


def test_alert_is_raised_when_due_and_retracted_by_late_bank_line(spark, tmp_path):
    def ingest_and_get_alerts(
        part: int, bank: list[tuple[int, int]], register: list[tuple[int, int]]
    ) -> list[int]:
        tables = {
            name: [
                {
                    id_column: amount,
                    "account_id": 1,
                    "txn_date": made_up.day(day),
                    "amount": amount,
                }
                for day, amount in rows
            ]
            for name, id_column, rows in zip(
                BOTH_FEEDS, ("line_id", "entry_id"), (bank, register)
            )
        }
        data_dir = made_up.write_tables(tmp_path / "data", tables, part)
        alerts_df = streams.stream_uncleared_entries(
            spark, data_dir, str(tmp_path / "output")
        )
        return sorted(row.entry_id for row in alerts_df.collect())

    assert ingest_and_get_alerts(0, bank=[(5, 30)], register=[(0, 10), (0, 20)]) == []
    assert ingest_and_get_alerts(1, bank=[(6, 20)], register=[(0, 30)]) == [10, 20]
    assert ingest_and_get_alerts(2, bank=[(0, 10)], register=[]) == [20]


def test_no_text_is_embedded_twice(spark, odd_run, odd_dir, tmp_path):
    for part in range(2):
        data_dir = made_up.write_tables(
            tmp_path,
            {"bank_statements": made_up.read_rows(odd_dir, "bank_statements")},
            part,
        )
    job = EmbeddingStream(spark, str(tmp_path / "output"), odd_run.model)
    embeddings_df = job.catch_up(
        stream_table(spark, data_dir, "bank_statements", files_per_batch=1)
    )
    assert_equals_sql(embeddings_df, odd_dir, streams_sql.STREAM_EMBEDDING_STORE)
    assert spark.read.parquet(str(tmp_path / "output/embeddings/batch=1")).isEmpty()
