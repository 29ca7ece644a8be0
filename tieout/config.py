"""Settings of a reconciliation run."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Weights(NamedTuple):
    """Share of the text, date and amount terms in a pair's confidence."""

    text: float = 0.6
    date: float = 0.3
    amount: float = 0.1


@dataclass(frozen=True)
class TileSizes:
    """How many rows one task compares at a time. They change the speed of an exact search, never its result.

    An approximate search and the best assignment may choose other pairs, always within their stated bounds.

    Attributes:
        candidates: An account with at most this many candidates is searched as a single block.
        block: Candidates per block in larger accounts.
        seekers: Rows that are compared with one block in one tile.
        unpruned_blocks: While the larger accounts together have at most this many times `candidates` squared pairs,
            every block is visited. The default is about as much work as the extra jobs that pruning takes. Where
            pairs are looked up, `indexed` takes the place of `candidates`.
        edges: Candidate pairs that one task of an auction holds. They also set the size of its periods.
    """

    candidates: int = 8192
    block: int = 1024
    seekers: int = 1024
    unpruned_blocks: int = 32
    edges: int = 4_000_000

    def __post_init__(self) -> None:
        if min(self.candidates, self.block, self.seekers, self.edges) < 1:
            raise ValueError(f"tile sizes must be positive, got {self}")

    @property
    def indexed(self) -> int:
        """Rows per block where a task looks pairs up in an index instead of scoring them all: 65,536 by default."""
        return max(self.block, min(self.block**2 // 16, 64 * self.block))


@dataclass(frozen=True)
class MatchConfig:
    """What counts as a match.

    Attributes:
        weights: Weights of the three confidence terms.
        threshold: Least confidence at which a best candidate is accepted.
        amount_scale: Gap in money at which the amount term reaches zero.
        scope: Never-null columns that name one independent pair of ledgers. Rows of different scopes
            never meet.
        tiles: Work sizes of the candidate search.
    """

    weights: Weights = Weights()
    threshold: float = 0.5
    amount_scale: float = 10.0
    scope: tuple[str, ...] = ("account_id",)
    tiles: TileSizes = TileSizes()

    def __post_init__(self) -> None:
        if self.amount_scale <= 0:
            raise ValueError(f"amount_scale must be positive, got {self.amount_scale}")
        if not self.scope:
            raise ValueError("scope must name at least one column")


DEFAULT_CONFIG = MatchConfig()
