"""Brute-force Python reference implementation of the matching rules, used to validate the Spark plans."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tests.made_up import Rows, read_rows
from tieout import Weights


class Pair(NamedTuple):
    account_id: int
    line_id: int
    entry_id: int
    terms: tuple[float, float, float]

    def confidence(self, weights: Sequence[float] = Weights()) -> float:
        return round(sum(weight * term for weight, term in zip(weights, self.terms)), 9)

    def scored(
        self, weights: Sequence[float] = Weights()
    ) -> tuple[int, int, int, float]:
        return *self[:3], self.confidence(weights)


def group_by_key(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_by_account(rows: Rows) -> dict[int, Rows]:
    return group_by_key(rows, lambda row: row["account_id"])


def get_lag_days(line: dict, entry: dict) -> int | None:
    return (
        (line["txn_date"] - entry["txn_date"]).days
        if line["txn_date"] and entry["txn_date"]
        else None
    )


def split_seeds(
    bank: Rows, register: Rows
) -> tuple[list[tuple[dict, dict]], Rows, Rows]:
    """Split one account's ledgers into unique-amount seed pairs, residual bank rows and residual register rows."""
    lines, entries = (
        group_by_key(rows, lambda row: row["amount"]) for rows in (bank, register)
    )
    unique_amounts = {
        amount
        for amount in lines
        if amount is not None and len(lines[amount]) == len(entries[amount]) == 1
    }
    residuals = (
        [row for row in rows if row["amount"] not in unique_amounts]
        for rows in (bank, register)
    )
    return [
        (lines[amount][0], entries[amount][0]) for amount in unique_amounts
    ], *residuals


def count_lags(seeds: Iterable[tuple[dict, dict]]) -> Counter:
    return Counter(days for seed in seeds if (days := get_lag_days(*seed)) is not None)


def top_pairs(
    pairs: Iterable[Pair],
    top_k: int = 1,
    floor: float = -np.inf,
    weights: Weights = Weights(),
    seeker: str = "line_id",
) -> list[tuple]:
    """Return (account, line, entry, confidence, rank) for the `top_k` pairs per `seeker` key.

    Pairs with a confidence below `floor` are excluded.
    """
    ranked_rows = []
    for candidates in group_by_key(pairs, lambda pair: getattr(pair, seeker)).values():
        top_rows = sorted(
            (pair.scored(weights) for pair in candidates),
            key=lambda row: (-row[3], row),
        )[:top_k]
        ranked_rows += [
            (*row, rank) for rank, row in enumerate(top_rows, 1) if row[3] >= floor
        ]
    return ranked_rows


class BruteForce:
    """Reference matcher that scores pairs exhaustively using a data directory's ledgers and word vectors."""

    def __init__(self, data_dir: str):
        self.bank = read_rows(data_dir, "bank_statements")
        self.register = read_rows(data_dir, "check_register")
        self._words = {
            row["word"]: np.array(row["embedding"])
            for row in read_rows(data_dir, "word_vectors")
        }
        self._vectors: dict[str | None, np.ndarray] = {}

    def vector(self, text: str | None) -> np.ndarray:
        if text not in self._vectors:
            words = [
                word.lower() for word in re.findall("[0-9]+|[a-zA-Z]+", text or "")
            ]
            total = sum(
                [self._words[word] for word in words if word in self._words]
                or [self._words["<empty>"]]
            )
            self._vectors[text] = total / (np.linalg.norm(total) or 1)
        return self._vectors[text]

    def pairs(self, bank: Rows, register: Rows, lag_counts: Counter) -> list[Pair]:
        peak_count = max(lag_counts.values(), default=1)
        pairs = []
        for line in bank:
            for entry in register:
                text_similarity = float(
                    self.vector(line["description"]) @ self.vector(entry["description"])
                )
                amount_diff = (
                    10
                    if None in (line["amount"], entry["amount"])
                    else float(abs(line["amount"] - entry["amount"]))
                )
                terms = (
                    text_similarity,
                    lag_counts[get_lag_days(line, entry)] / peak_count,
                    max(0.0, 1 - amount_diff / 10),
                )
                pairs.append(
                    Pair(line["account_id"], line["line_id"], entry["entry_id"], terms)
                )
        return pairs

    @cached_property
    def residual_pairs(self) -> list[Pair]:
        registers = group_by_account(self.register)
        pairs = []
        for account_id, bank in group_by_account(self.bank).items():
            seeds, *residuals = split_seeds(bank, registers[account_id])
            pairs += self.pairs(*residuals, count_lags(seeds))
        return pairs

    @cached_property
    def allowed(self) -> list[tuple[int, int, int, float]]:
        """The scored residual pairs that meet the confidence threshold."""
        return [row for pair in self.residual_pairs if (row := pair.scored())[3] >= 0.5]
