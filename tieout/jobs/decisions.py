"""Apply accountants' review decisions to stored matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.frames import union_by_name
from tieout.operators.ledgers import Ledgers
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.triage import get_latest_verdicts, resolve_verdicts
from tieout.scratch import materialize
from tieout.sources.stored import BatchTable, VersionedTable


class ReviewedMatches:
    """Stores each bank row's proposed and final register entry under `base_dir`, along with the verdict history."""

    def __init__(self, spark: SparkSession, base_dir: str):
        line_schema = "account_id bigint, line_id bigint"
        match_schema = "proposed_entry_id bigint, entry_id bigint, status string, decision_id bigint"
        verdict_schema = "entry_id bigint, verdict string, decision_id bigint, decided_at timestamp_ntz"
        self._matches = VersionedTable(
            spark, f"{base_dir}/matches", f"{line_schema}, {match_schema}"
        )
        self._verdicts = BatchTable(
            spark, f"{base_dir}/verdicts", f"{line_schema}, {verdict_schema}"
        )

    def initialize(self, run: Reconciliation) -> None:
        """Write the run's automatic matches, unless the table is already initialized."""
        if not self._matches.next_generation:
            proposals = run.matches.withColumn("proposed_entry_id", F.col("entry_id"))
            bank_rows = run.ledgers.per_bank_row(proposals, "proposed_entry_id")
            self._matches.write(
                resolve_verdicts(bank_rows, self._verdicts.read(), run.scope)
            )

    def merge(self, decisions: DataFrame, ledgers: Ledgers) -> None:
        """Record decisions and upsert the affected bank rows. Handles duplicate and out-of-order decisions."""
        existing = self._verdicts.read()
        incoming = materialize(
            ledgers.locate(get_latest_verdicts(decisions), columns=()).select(
                *existing.columns
            )
        )
        line_ids = incoming.select("line_id").distinct()
        verdicts = materialize(
            get_latest_verdicts(
                union_by_name(incoming, existing.join(line_ids, "line_id", "semi"))
            )
        )
        self._verdicts.append(incoming)
        affected = (
            self.read()
            .join(line_ids, "line_id", "semi")
            .select("account_id", "line_id", "proposed_entry_id")
        )
        self._matches.upsert(
            materialize(resolve_verdicts(affected, verdicts, ledgers.scope)),
            ["line_id"],
        )

    def read(self) -> DataFrame:
        return self._matches.read()
