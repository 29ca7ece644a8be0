"""Character trigram similarity, the fallback when no embedding model is available."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import expand_ranges
from tieout.text.model import TextModel, TextScorer, factorize_texts

_SEPARATORS = re.compile("[^A-Za-z0-9]+")
_MAX_HITS_PER_BATCH = 2_000_000


class TrigramModel(TextModel):
    """Scores two descriptions by the cosine similarity of their character trigram sets.

    Tolerates missing letters and store numbers, but misses semantic similarity such as "supermarket" and "groceries".
    """

    def scorer(self, descriptions: DataFrame) -> TextScorer:
        return TextScorer(
            TrigramSpace,
            simplify=_normalize_texts,
            tokens=F.arrow_udf(_extract_trigram_sets, "array<int>"),
        )


class TrigramSpace:
    """A `TextSpace` that counts shared trigrams using an inverted index.

    Each trigram's three bytes are packed into one integer, so distinct trigrams never collide.
    """

    def __init__(self, texts: pa.Array):
        self.codes, distinct_texts = factorize_texts(texts)
        padded = [f" {text} " for text in _normalize_texts(distinct_texts)]
        text_offsets = np.cumsum([0, *map(len, padded)])
        chars = np.frombuffer("".join(padded).encode("ascii"), np.uint8).astype(
            np.int32
        )
        text_indices, positions = expand_ranges(text_offsets[:-1], text_offsets[1:] - 2)
        packed_keys = np.sort(
            text_indices << 24
            | chars[positions] << 16
            | chars[positions + 1] << 8
            | chars[positions + 2]
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        self._grams = packed_keys & 0xFFFFFF
        self._offsets = np.searchsorted(packed_keys >> 24, np.arange(len(text_offsets)))
        self._sizes = np.maximum(np.diff(self._offsets), 1)

    def sets(self) -> pa.Array:
        """Return the trigram set of each row."""
        return pa.ListArray.from_arrays(
            self._offsets.astype(np.int32), self._grams.astype(np.int32)
        ).take(self.codes)

    def against(self, right: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        right_indices, right_grams = self._grams_of(right)
        sort_order = np.argsort(right_grams)
        return partial(
            self._similarities,
            right,
            right_indices[sort_order],
            right_grams[sort_order],
        )

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        packed_keys = (
            pair_indices << 24 | grams
            for pair_indices, grams in map(self._grams_of, (left, right))
        )
        shared_keys = np.intersect1d(*packed_keys, assume_unique=True)
        return np.bincount(shared_keys >> 24, minlength=len(left)) / np.sqrt(
            self._sizes[left] * self._sizes[right]
        )

    def _similarities(
        self,
        right: np.ndarray,
        right_indices: np.ndarray,
        right_grams: np.ndarray,
        left: np.ndarray,
    ) -> np.ndarray:
        left_indices, left_grams = self._grams_of(left)
        starts = np.searchsorted(right_grams, left_grams)
        stops = np.searchsorted(right_grams, left_grams, "right")
        if len(left) > 1 and (stops - starts).sum() > _MAX_HITS_PER_BATCH:
            return np.vstack(
                [
                    self._similarities(right, right_indices, right_grams, half)
                    for half in np.array_split(left, 2)
                ]
            )
        left_hits, right_hits = expand_ranges(starts, stops)
        shared_counts = np.bincount(
            left_indices[left_hits] * len(right) + right_indices[right_hits],
            minlength=len(left) * len(right),
        )
        return shared_counts.reshape(len(left), -1) / np.sqrt(
            np.outer(self._sizes[left], self._sizes[right])
        )

    def _grams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code_indices, positions = expand_ranges(
            self._offsets[codes], self._offsets[codes + 1]
        )
        return code_indices, self._grams[positions]


def _normalize_texts(texts: Sequence[str]) -> list[str]:
    return [_SEPARATORS.sub(" ", text).strip().lower() for text in texts]


def _extract_trigram_sets(texts: pa.Array) -> pa.Array:
    return TrigramSpace(texts).sets()
