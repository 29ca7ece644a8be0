"""Pairwise confidence terms for the rows of a tile, computed in cache-sized strips.

A scoring tile has three inputs: *seekers*, the rows to find matches for; *candidates*, the rows of the
other ledger; and one row with the scope's lag model. Build them with `to_search_rows` and `pack_lag_models`.

Floating-point operations mirror the column expressions in `functions.scores`, in order, so results are bit-identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import column_to_numpy
from tieout.functions.dates import DAY_MICROS, wall_clock_micros
from tieout.functions.money import UNITS_PER_CENT, cent_parts, cents, decimals_of
from tieout.functions.scores import SCORE_UNITS
from tieout.functions.text import filled
from tieout.operators.tiles import Tile
from tieout.text.model import TextSpace

STRIP_PAIRS = 32_768

# Sentinel for a null date or amount. The two sides use opposite signs so that even two nulls are far apart.
FAR = 2**61

# Any valid NumPy index into a batch column.
Rows = slice | tuple | np.ndarray


def to_search_rows(stacked_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Project stacked rows to `passthrough_cols` and the columns needed for confidence scoring."""
    has_fractional_cents = decimals_of(stacked_df.schema["amount"].dataType) > 2
    return stacked_df.select(
        *passthrough_cols,
        "side",
        "row_id",
        filled(F.col("description")).alias("text"),
        wall_clock_micros("txn_date").alias("moment"),
        cents(F.col("amount")).alias("cents"),
        *(
            [cent_parts(F.col("amount")).alias("cent_parts")]
            if has_fractional_cents
            else []
        ),
    )


def pack_lag_models(lags: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Collect each scope's lag model into one row. There is one item per distinct lag, so the date range bounds its size.

    If `lags` has a `weighting` column, the models for all weightings are packed into the same row.
    """
    lag_struct = F.struct(
        "lag_days", "p_date", *{"weighting"}.intersection(lags.columns)
    )
    return lags.groupBy(*scope).agg(F.collect_list(lag_struct).alias("lags"))


@dataclass(frozen=True)
class ScoringRules:
    """Parameters a task needs to score pairs. `lag_sign` is 1 if the seekers are bank rows and -1 otherwise."""

    space: Callable[[pa.Array], TextSpace]
    amount_scale: float
    lag_sign: int = 1
    lag_models: int = 1


class BatchScorer:
    """Scores the tiles of one Arrow batch, encoding its texts only once."""

    def __init__(self, rules: ScoringRules, batch: pa.RecordBatch):
        self.amount_scale = rules.amount_scale
        self._lag_models = rules.lag_models
        self.space = rules.space(batch.column("features"))
        self.moments = [
            column_to_numpy(batch, "moment", sentinel) * rules.lag_sign
            for sentinel in (FAR, -FAR)
        ]
        self.cents = [
            column_to_numpy(batch, "cents", sentinel) for sentinel in (FAR, -FAR)
        ]
        self._cent_parts = (
            column_to_numpy(batch, "cent_parts")
            if "cent_parts" in batch.column_names
            else None
        )
        lags = batch.column("lags")
        self._lag_offsets = lags.offsets.to_numpy()
        self._lag_days, self._p_date, *model_ids = (
            column.to_numpy() for column in lags.values.flatten()
        )
        self._model_of = (
            model_ids[0] if model_ids else np.zeros(len(self._p_date), np.intp)
        )

    @property
    def exact_amounts(self) -> list[np.ndarray]:
        """Key columns that are all equal for two candidates if and only if their amounts are equal."""
        return [
            self.cents[1],
            *([] if self._cent_parts is None else [self._cent_parts]),
        ]

    def strips(self, tile: Tile) -> Iterator[tuple[int, np.ndarray]]:
        """For each strip of seekers, yield its batch offset and its score terms, shaped (3, seekers, candidates).

        Each additional lag model adds a date term before the amount term. The next strip overwrites the terms buffer.
        """
        seekers, candidates, lags = tile
        width = candidates.stop - candidates.start
        if not width or seekers.start == seekers.stop:
            return
        text_codes, text_idx = np.unique(
            self.space.codes[candidates], return_inverse=True
        )
        timestamps, timestamp_idx = np.unique(
            self.moments[1][candidates], return_inverse=True
        )
        similarity_fn = self.space.against(text_codes)
        first_lag, p_date = self.lag_table(lags)
        strip_height = min(max(1, STRIP_PAIRS // width), seekers.stop - seekers.start)
        num_terms = 2 + len(p_date)
        terms_buffer = np.empty(num_terms * strip_height * width)
        diffs_buffer = np.empty((strip_height, width), np.int64)
        for start in range(seekers.start, seekers.stop, strip_height):
            strip = slice(start, min(start + strip_height, seekers.stop))
            diffs = diffs_buffer[: strip.stop - start]
            terms = terms_buffer[: num_terms * diffs.size].reshape(
                num_terms, *diffs.shape
            )
            text_term = terms[0]
            date_terms = terms[1:-1]
            amount_term = terms[-1]
            similarity_fn(self.space.codes[strip]).take(
                text_idx, axis=1, out=text_term, mode="clip"
            )
            lag_days = (self.moments[0][strip, None] - timestamps) // DAY_MICROS
            p_date.take(lag_days - first_lag, axis=1, mode="clip").take(
                timestamp_idx, axis=2, out=date_terms, mode="clip"
            )
            self.amount_scores((strip, None), candidates, diffs, amount_term)
            yield start, terms

    def amount_scores(
        self,
        seekers: Rows,
        candidates: Rows,
        diffs: np.ndarray | None = None,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the amount term between the given batch rows. `diffs` and `out` are optional preallocated buffers."""
        diffs = np.subtract(
            self.cents[0][seekers], self.cents[1][candidates], out=diffs
        )
        if (fractional_cents := self._cent_parts) is None:
            scores = np.divide(np.abs(diffs, out=diffs), 100, out=out)
        else:
            subcent_diffs = diffs * float(UNITS_PER_CENT) + (
                fractional_cents[seekers] - fractional_cents[candidates]
            )
            scores = np.divide(np.abs(subcent_diffs), 100 * UNITS_PER_CENT, out=out)
        scores /= -self.amount_scale
        scores += 1
        return np.maximum(scores, 0, out=scores)

    def lag_table(self, lags: slice) -> tuple[int, np.ndarray]:
        """Return the first lag and a `p_date` table by model and lag, zero-padded at both ends for out-of-range lags."""
        items = slice(self._lag_offsets[lags.start], self._lag_offsets[lags.stop])
        lag_days = self._lag_days[items]
        first_lag = int(lag_days.min(initial=0)) - 1
        table = np.zeros(
            (self._lag_models, int(lag_days.max(initial=0)) - first_lag + 2)
        )
        table[self._model_of[items], lag_days - first_lag] = self._p_date[items]
        return first_lag, table


def weighted_sums(weights: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return unrounded confidences, shaped (weightings, seekers, candidates). Each weighting may have its own date term."""
    text_weight, date_weight, amount_weight = weights.T[:, :, None, None]
    sums = text_weight * terms[0]
    sums += date_weight * (terms[1] if len(terms) == 3 else terms[1:-1])
    sums += amount_weight * terms[-1]
    return sums


def to_score_units(scores: np.ndarray) -> np.ndarray:
    """Convert scores to whole `SCORE_UNITS`, rounding decimal halves away from zero."""
    floored = np.floor(scores * SCORE_UNITS)
    return floored + (scores >= min_score_for_units(floored + 1))


def min_score_for_units(units: np.ndarray | float) -> np.ndarray:
    """Return the smallest score that rounds to `units`. Comparing against it avoids rounding every score."""
    lower_bound = np.asarray((units - 0.5) / SCORE_UNITS)
    return np.nextafter(lower_bound, 0, out=lower_bound, where=lower_bound < 0)
