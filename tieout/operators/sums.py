"""Subset-sum matching for bank rows that settle two or three register entries at once.

Each day's unmatched bank amounts are co-partitioned with the register entries in that day's clearing window.
A task then searches the sorted amounts and stops at the first solution in id order, without enumerating combinations.
Totals with no solution would each try every pair, so a task computes its window's pair sums once and reuses them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import expand_ranges, column_to_numpy
from tieout.functions.dates import CLEARING_DAYS, to_epoch_days
from tieout.functions.money import cents
from tieout.functions.scores import SCORE_PLACES, round_score
from tieout.functions.text import filled
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import BANK, REGISTER, on_side, exclude_paired_rows
from tieout.operators.reconciliation import (
    SCORED,
    SEED,
    Reconciliation,
    with_phase,
    list_outcomes,
)
from tieout.operators.search import PartnerSearch
from tieout.operators.skew import find_skewed_keys, join_lookup, salt_skewed_keys
from tieout.operators.tiles import Tile, map_tiles, identity_mapping
from tieout.scratch import materialize

SUM = "sum"
MAX_PARTS = 3

MAX_WINDOW_ROWS = 200_000
TOTALS_PER_TILE = 4096
_MAX_LOOKUPS_PER_BATCH = 2_000_000

# The pair-sum bitmap is indexed modulo its size. This prime caps that size at 67 MB.
_MAX_BITMAP_SIZE = 67_108_859


def find_sums(
    residual: DataFrame,
    scope: Sequence[str],
    days: int = CLEARING_DAYS,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Find the `entry_ids`, if any, that sum to each bank amount that no single register row matches.

    Entries must be positive and dated at most `days` before the bank row. Pairs are preferred over triples, and ties
    are broken by lowest ids. An entry may be matched to several bank rows.
    """
    window_keys = [*scope, "day"]
    rows = residual.select(
        *scope,
        "side",
        "row_id",
        to_epoch_days(F.col("txn_date")).alias("day"),
        cents(F.col("amount")).alias("cents"),
    ).filter(F.col("cents") > 0)
    register = rows.filter(on_side(REGISTER)).drop("side")
    bank = rows.filter(on_side(BANK) & F.col("day").isNotNull())
    unmatched = join_lookup(
        bank, register.select(*scope, "cents").distinct(), [*scope, "cents"], "anti"
    )
    unmatched = materialize(
        unmatched.select(*window_keys, "cents", F.col("row_id").alias("line_id"))
    )
    max_totals = unmatched.groupBy(*window_keys).agg(F.max("cents").alias("largest"))
    entries = (
        first_n_per_key(register, [*window_keys, "cents"], ["row_id"], MAX_PARTS)
        .withColumn("day", F.explode(F.sequence("day", F.col("day") + days)))
        .transform(join_lookup, max_totals, window_keys)
        .filter(F.col("cents") < F.col("largest"))
        .drop("largest")
    )
    totals = unmatched.select(*window_keys, "cents").distinct()
    totals, entries = _split_by_residue(
        totals, materialize(entries), window_keys, window_rows
    )
    tile_keys = [*window_keys, "residues"]
    solutions = map_tiles(
        salt_skewed_keys(
            totals, [entries], tile_keys, "cents", TOTALS_PER_TILE, "salt"
        ),
        [*tile_keys, "salt"],
        _solve_windows,
        order=["cents", "row_id"],
        copied=[identity_mapping(*window_keys, "cents")],
        computed="entry_count int, first bigint, second bigint, third bigint",
    ).withColumn(
        "entry_ids",
        F.slice(F.array("first", "second", "third"), 1, F.col("entry_count")),
    )
    best_solutions = materialize(
        first_n_per_key(
            solutions, [*window_keys, "cents"], ["entry_count", "entry_ids"]
        )
    )
    return join_lookup(unmatched, best_solutions, [*window_keys, "cents"]).select(
        *scope, "line_id", "entry_count", "entry_ids"
    )


def describe_sums(run: Reconciliation) -> DataFrame:
    """Return the run's sum matches with their `combined_description` and its `text_score` against the bank text."""
    line_keys = [*run.scope, "line_id"]
    ledgers = run.residual_ledgers
    entries = find_sums(run.residual, run.scope).withColumn(
        "entry_id", F.explode("entry_ids")
    )
    descriptions = F.sort_array(
        F.collect_list(
            F.struct("entry_id", filled(F.col("description_check")).alias("text"))
        )
    )
    combined = (
        ledgers.with_register(entries)
        .groupBy(*line_keys, "entry_count", "entry_ids")
        .agg(F.array_join(descriptions["text"], " ").alias("combined_description"))
    )
    return run.model.compare(
        ledgers.with_bank(combined), right="combined_description"
    ).select(
        *line_keys,
        F.col("amount_bank").alias("amount"),
        "entry_count",
        "entry_ids",
        "combined_description",
        round_score(F.col("text_score")).alias("text_score"),
    )


def outcomes_with_sums(run: Reconciliation) -> DataFrame:
    """The outcomes when plausible, undisputed sums are settled between the seeds and the scored matches.

    A sum is plausible if its text would let a pair with a perfect date and amount reach the threshold.
    """
    scope = run.scope
    config = run.config
    weights = run.config.weights
    min_text_score = round(
        (config.threshold - weights.date - weights.amount) / weights.text, SCORE_PLACES
    )
    plausible_sums = describe_sums(run).filter(F.col("text_score") >= min_text_score)
    candidate_pairs = materialize(
        plausible_sums.select(
            *scope, "line_id", "entry_count", F.explode("entry_ids").alias("entry_id")
        )
    )
    exclusive_entry_counts = (
        candidate_pairs.groupBy(*scope, "entry_id")
        .agg(F.count("*").alias("claims"), F.min("line_id").alias("line_id"))
        .filter(F.col("claims") == 1)
        .groupBy(*scope, "line_id")
        .agg(F.count("*").alias("entry_count"))
    )
    sum_matches = materialize(
        candidate_pairs.join(
            exclusive_entry_counts, [*scope, "line_id", "entry_count"], "semi"
        )
    )
    unmatched = materialize(exclude_paired_rows(run.residual, sum_matches, scope))
    scored_matches = materialize(
        PartnerSearch(unmatched, run.model, config).matches(run.lags)
    )
    matches = union_by_name(
        with_phase(run.seeds, SEED),
        with_phase(sum_matches, SUM),
        with_phase(scored_matches, SCORED),
    )
    return list_outcomes(
        matches, exclude_paired_rows(unmatched, scored_matches, scope), scope
    )


def _split_by_residue(
    totals: DataFrame, entries: DataFrame, window_keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Partition windows with more than `max_rows` entries into tiles keyed by `residues`, without losing solutions.

    Entries are bucketed into residue classes by amount. A solution's residues sum to the residue of its total, so
    each total only needs the class triples with that sum. A pair is found in the triple that adds class 0.
    The modulus is coprime to 10 so that round amounts are distributed evenly.
    """
    modulus = F.floor(F.col("count") * MAX_PARTS / max_rows / 10) * 10 + 7
    skewed_windows = find_skewed_keys(entries, window_keys, max_rows).select(
        *window_keys, modulus.alias("modulus")
    )
    max_residue = F.col("modulus") - 1
    tiled_totals = (
        join_lookup(totals, skewed_windows, window_keys)
        .withColumn("low", F.explode(F.sequence(F.lit(0), max_residue)))
        .withColumn("middle", F.explode(F.sequence("low", max_residue)))
        .withColumn(
            "high",
            F.pmod(F.col("cents") - F.col("low") - F.col("middle"), F.col("modulus")),
        )
        .filter(F.col("high") >= F.col("middle"))
        .withColumn("residues", F.concat_ws(",", "low", "middle", "high"))
    )
    residue_classes = tiled_totals.select(
        *window_keys,
        "residues",
        F.explode(F.array("low", "middle", "high")).alias("class"),
    )
    tiled_entries = (
        join_lookup(entries, skewed_windows, window_keys)
        .withColumn("class", F.pmod("cents", F.col("modulus")))
        .join(residue_classes.distinct(), [*window_keys, "class"])
    )

    def union_with_unskewed(rows: DataFrame, tiled_rows: DataFrame) -> DataFrame:
        unskewed_rows = join_lookup(
            rows, skewed_windows, window_keys, "anti"
        ).withColumn("residues", F.lit(""))
        return unskewed_rows.union(tiled_rows.select(*unskewed_rows.columns))

    return union_with_unskewed(totals, tiled_totals), union_with_unskewed(
        entries, tiled_entries
    )


def _solve_windows(
    batch: pa.RecordBatch, tiles: Sequence[Tile]
) -> Iterator[np.ndarray]:
    """Tile kernel: yield the best solution for each solvable total, padded to three ids."""
    amounts = column_to_numpy(batch, "cents")
    ids = column_to_numpy(batch, "row_id")
    for total_rows, entry_rows in tiles:
        if entry_rows.stop - entry_rows.start < 2:
            continue
        entry_index = _EntryIndex(amounts[entry_rows], ids[entry_rows])
        for row in range(total_rows.start, total_rows.stop):
            if entry_ids := entry_index.best_pair(
                amounts[row]
            ) or entry_index.best_triple(amounts[row]):
                yield np.array([row, len(entry_ids), *entry_ids, 0][: 2 + MAX_PARTS])[
                    :, None
                ]


class _EntryIndex:
    """An index of one window's entries by distinct amount. The input must be sorted by amount, then id."""

    def __init__(self, amounts: np.ndarray, ids: np.ndarray):
        self._amounts, self._starts, self._copies = np.unique(
            amounts, return_index=True, return_counts=True
        )
        self._ids = ids
        self._by_first_id = np.argsort(ids[self._starts])
        self._firsts_tried = 0

    def best_pair(self, total: int) -> list[int]:
        return self._lowest_ids(*self._halves(np.array([total]))[1:])

    def best_triple(self, total: int) -> list[int]:
        """Return the lowest ids of three entries that sum to `total`, or an empty list.

        First entries are tried in id order, in growing batches. The earliest that can be completed is in the result.
        """
        pending = self._by_first_id[self._amounts[self._by_first_id] < total]
        batch_size = 16
        # Building the bitmap costs about as much as one failed search, so defer it until that much work has been done.
        if self._firsts_tried >= len(self._amounts) > batch_size:
            pending = pending[
                self._pair_sums[(total - self._amounts[pending]) % len(self._pair_sums)]
            ]
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            self._firsts_tried += len(batch)
            first_idx, larger_idx, smaller_idx = self._halves(
                total - self._amounts[batch]
            )
            if entry_ids := self._lowest_ids(batch[first_idx], larger_idx, smaller_idx):
                return entry_ids
            batch_size = min(
                4 * batch_size, max(1, _MAX_LOOKUPS_PER_BATCH // len(self._amounts))
            )
        return []

    @cached_property
    def _pair_sums(self) -> np.ndarray:
        """A bitmap of all sums of two amounts, modulo its size. False positives are possible; false negatives are not."""
        bitmap = np.zeros(
            min(
                2 * int(self._amounts[-1]) + 1,
                64 * len(self._amounts) ** 2 + 7,
                _MAX_BITMAP_SIZE,
            ),
            bool,
        )
        for i, amount in enumerate(self._amounts):
            bitmap[(amount + self._amounts[i:]) % len(bitmap)] = True
        return bitmap

    def _halves(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all two-sum solutions for `totals` as index arrays: (total, larger amount, smaller amount)."""
        amounts = self._amounts
        total_idx, larger_idx = expand_ranges(
            np.searchsorted(amounts, (totals + 1) // 2),
            np.searchsorted(amounts, totals),
        )
        complements = totals[total_idx] - amounts[larger_idx]
        smaller_idx = np.searchsorted(amounts, complements)
        is_match = amounts[smaller_idx] == complements
        return total_idx[is_match], larger_idx[is_match], smaller_idx[is_match]

    def _lowest_ids(self, *amount_indices: np.ndarray) -> list[int]:
        """Return the lexicographically smallest id list among the combinations. Repeated amounts need distinct entries."""
        if not len(amount_indices[0]):
            return []
        combinations = np.array(amount_indices)
        offsets = np.array(
            [
                (combinations[:i] == combinations[i]).sum(axis=0)
                for i in range(len(combinations))
            ]
        )
        is_feasible = (offsets < self._copies[combinations]).all(axis=0)
        ids = np.sort(
            self._ids[(self._starts[combinations] + offsets)[:, is_feasible]], axis=0
        )
        return ids[:, np.lexsort(ids[::-1])[0]].tolist() if is_feasible.any() else []
