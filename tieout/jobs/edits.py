"""Incrementally update the register and the audit report when register entries are edited."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import DEFAULT_CONFIG, MatchConfig
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import Ledgers
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.reports import with_match_type
from tieout.operators.sieve import bloom_prefilter, bloom_anti_join
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.sources.stored import BatchTable, VersionedTable
from tieout.sources.tables import FEED_SCHEMAS
from tieout.text.model import TextModel

EDIT_KINDS = ("insert", "update", "delete")
UNMATCHED = "unmatched"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each entry's latest valid edit, regardless of arrival order, with `last_edit_id` and a `deleted` flag."""
    valid = edits.filter(F.col("edit_kind").isin(*EDIT_KINDS))
    latest = first_n_per_key(
        valid, ["entry_id"], [F.desc("edited_at"), F.desc("edit_id")]
    )
    return latest.withColumn(
        "deleted", F.col("edit_kind") == "delete"
    ).withColumnRenamed("edit_id", "last_edit_id")


def apply_edits(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the register. Inserts and updates are both treated as full-row upserts."""
    latest_edits = get_latest_edits(edits)
    unedited = bloom_anti_join(
        register, materialize(latest_edits.select("entry_id")), ["entry_id"]
    )
    return union_by_name(unedited, latest_edits.filter(~F.col("deleted")))


def get_affected_accounts(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the accounts that an edit references or that an edited entry previously belonged to."""
    edited_ids = materialize(edits.select("entry_id").distinct())
    original_entries = bloom_prefilter(register, edited_ids, ["entry_id"]).join(
        edited_ids, "entry_id", "semi"
    )
    return materialize(
        edits.select("account_id")
        .union(original_entries.select("account_id"))
        .distinct()
    )


class StoredRegister:
    """A check register stored at `path` and updated by merging edits.

    Each entry tracks its latest edit and deletes are kept as tombstones, so stale edits that arrive late are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FEED_SCHEMAS['check_register']}, last_edit_id bigint, edited_at timestamp_ntz, deleted boolean"
        self._table = VersionedTable(spark, path, schema)

    def initialize(self, register: DataFrame) -> None:
        """Write the unedited register, unless the table is already initialized."""
        edit_defaults = {
            "last_edit_id": F.lit(None),
            "edited_at": F.lit(None),
            "deleted": F.lit(False),
        }
        if not self._table.next_generation:
            self._table.write(register.withColumns(edit_defaults))

    def merge(self, edits: DataFrame) -> None:
        version = F.struct("edited_at", "last_edit_id")
        applied = (
            self._table.read()
            .filter(F.col("last_edit_id").isNotNull())
            .select("entry_id", version.alias("applied"))
        )
        incoming = get_latest_edits(edits).join(applied, "entry_id", "left")
        newer_edits = materialize(
            incoming.filter(F.col("applied").isNull() | (version > F.col("applied")))
        )
        self._table.upsert(newer_edits, ["entry_id"])

    def read(self) -> DataFrame:
        return self._table.read().filter(~F.col("deleted")).drop("edited_at", "deleted")


class StoredReport:
    """Stores the outcome of every ledger row at `path`, refreshed one whole account at a time.

    A single changed row can invalidate a seed match and change every score in its account, so the account is the
    smallest unit that can be recomputed. Each run appends to `outcomes` and then to `accounts`. Reads return the
    latest run for each account.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: TextModel,
        config: MatchConfig = DEFAULT_CONFIG,
    ):
        schema = "account_id bigint, line_id bigint, entry_id bigint, match_type string, confidence_score double"
        self._outcomes = BatchTable(
            spark, f"{path}/outcomes", f"{schema}, refreshed boolean"
        )
        self._accounts = BatchTable(spark, f"{path}/accounts", "account_id bigint")
        self._model, self._config = model, config

    def initialize(self, ledgers: Ledgers) -> None:
        """Write the report for all accounts, unless one already exists."""
        if not self._accounts.next_batch:
            self._add_run(
                ledgers,
                ledgers.stacked().select("account_id").distinct(),
                refreshed=False,
            )

    def refresh(self, ledgers: Ledgers, accounts: DataFrame) -> None:
        """Recompute the given accounts from the current ledgers and replace all their stored rows."""
        self._add_run(ledgers.restricted_to(accounts), accounts, refreshed=True)

    def read(self) -> DataFrame:
        latest_runs = (
            self._accounts.read_numbered()
            .groupBy("account_id")
            .agg(F.max("batch").alias("batch"))
        )
        return join_lookup(
            self._outcomes.read_numbered(), latest_runs, ["account_id", "batch"], "semi"
        ).drop("batch")

    def _add_run(self, ledgers: Ledgers, accounts: DataFrame, refreshed: bool) -> None:
        run = Reconciliation(
            ledgers.bank, ledgers.register, self._model, self._config, carried=()
        )
        report = with_match_type(run.outcomes_alone()).withColumn(
            "refreshed", F.lit(refreshed)
        )
        self._outcomes.append(report, self._accounts.next_batch)
        self._accounts.append(accounts)


def find_changed_matches(
    ledgers: Ledgers,
    edits: DataFrame,
    model: TextModel,
    config: MatchConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the bank rows whose match phase or register entry changes when the edits are applied.

    Both versions of each affected account are reconciled in a single run by adding `version` to the scope.
    """
    affected_accounts = get_affected_accounts(ledgers.register, edits)
    before = ledgers.restricted_to(affected_accounts)
    run = Reconciliation(
        before.bank.withColumn("version", F.explode(F.lit(["before", "after"]))),
        union_by_name(
            before.register.withColumn("version", F.lit("before")),
            apply_edits(before.register, edits).withColumn("version", F.lit("after")),
        ),
        model,
        replace(config, scope=("account_id", "version")),
        carried=(),
    )
    change_kind = (
        F.when(F.col("entry_id_before").isNull(), "gained")
        .when(F.col("entry_id_after").isNull(), "lost")
        .when(F.col("entry_id_before") != F.col("entry_id_after"), "rematched")
        .when(F.col("state_before") != F.col("state_after"), "phase_changed")
    )

    def get_version_value(version: str, column: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(column)))

    pivoted = run.matches.groupBy("account_id", "line_id").agg(
        *(
            F.nvl(get_version_value(v, "phase"), F.lit(UNMATCHED)).alias(f"state_{v}")
            for v in ("before", "after")
        ),
        *(
            get_version_value(v, "entry_id").alias(f"entry_id_{v}")
            for v in ("before", "after")
        ),
    )
    changes = pivoted.select(
        "account_id", "line_id", change_kind.alias("change_kind"), *pivoted.columns[2:]
    )
    return changes.filter(F.col("change_kind").isNotNull())
