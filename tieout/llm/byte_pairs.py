"""Byte-pair encoding (BPE) as a monoid: the encoding of a concatenation is computed from the encodings of its parts.

BPE starts from single bytes and repeatedly merges the adjacent pair that forms the lowest-ranked token, leftmost
first. Two tokens are *stable* if encoding their concatenated bytes yields the same two tokens. A token sequence is
the encoding of its bytes if and only if every adjacent pair is stable: until a merge first crosses a boundary, the
merges on either side happen in the same order as they do for that pair alone. Concatenation therefore only needs to
re-encode a window around the split point, expanding it until both ends are stable with the tokens outside it, which
provably remain unchanged.

In a long run such as "aaaa...", concatenation can shift every token after the split point. To keep memory linear in
the text length, a wide window whose start is stable is committed as is, and its end becomes the next split point.

An encoding is stored as *marks*, a per-byte mask of token starts. All split points at one recursion level are
processed in a single batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.arrays import expand_ranges

# Together these limit the window cache to tens of megabytes.
MEMO_WINDOWS = 2**17
MEMO_WINDOW_BYTES = 32

# Longer windows use a separate small LRU cache, since the same windows recur within a run.
RECENT_WINDOWS = 64

# A split point advances by at least this many bytes. Each advance scans all marks, so their count is capped too.
STRIDE_BYTES = 2**12
MOST_MOVES = 256


class PackedByteStrings(NamedTuple):
    """Byte strings in one buffer: string i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> PackedByteStrings:
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.intp)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def as_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class BytePairEncoder:
    """Encodes by the `ranks` of a vocabulary that has every single byte. Results do not depend on `stride`."""

    def __init__(self, ranks: Mapping[bytes, int], stride: int = STRIDE_BYTES):
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ranks = pa.array(ranks.values(), pa.int32())
        self._remembered = lru_cache(MEMO_WINDOWS)(partial(_merged, ranks))
        self._recent = lru_cache(RECENT_WINDOWS)(partial(_merged, ranks))
        self._stride = stride

    def marks(self, strings: PackedByteStrings) -> np.ndarray:
        """Compute each string's marks by recursively encoding its halves. Duplicate halves are encoded only once."""
        starts = strings.bounds[:-1]
        stops = strings.bounds[1:]
        if (stops - starts <= 1).all():
            return np.ones(len(strings.data), np.uint8)
        splits = (starts + stops) // 2
        halves = (
            PackedByteStrings(
                strings.data, np.append(0, np.column_stack([splits, stops]))
            )
            .as_arrow()
            .dictionary_encode()
        )
        distinct = PackedByteStrings.of(halves.dictionary)
        marks = PackedByteStrings.of(
            PackedByteStrings(self.marks(distinct), distinct.bounds)
            .as_arrow()
            .take(halves.indices)
        ).data
        return self.joined(strings.data, marks, starts, splits, stops)

    def joined(
        self,
        data: np.ndarray,
        marks: np.ndarray,
        starts: np.ndarray,
        splits: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Combine the `marks` of adjacent ranges [start, split) and [split, stop) into those of their concatenation."""
        marks = marks.copy()
        stride = max(self._stride, len(data) // MOST_MOVES)
        pending = np.stack([starts, splits, stops])[
            :, (starts < splits) & (splits < stops)
        ]
        while pending.size:
            pending = self._mend(data, marks, pending, stride)
        return marks

    def ids(self, pieces: PackedByteStrings, marks: np.ndarray) -> pa.Array:
        """Return each piece's token ids. A piece in the vocabulary maps to that token, even if no merges produce it."""
        in_vocab = pc.is_in(pieces.as_arrow(), self._tokens).to_numpy(
            zero_copy_only=False
        )
        marks = np.append(marks & ~in_vocab.repeat(np.diff(pieces.bounds)), True)
        marks[pieces.bounds] = True
        boundaries = np.flatnonzero(marks)
        ids = self._ranks.take(
            pc.index_in(
                PackedByteStrings(pieces.data, boundaries).as_arrow(), self._tokens
            )
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, pieces.bounds).astype(np.int32), ids
        )

    def _mend(
        self, data: np.ndarray, marks: np.ndarray, pending: np.ndarray, stride: int
    ) -> np.ndarray:
        """Re-encode around each (start, split, stop) in `pending`, updating `marks` in place.

        Returns the entries that need another pass, with their split points advanced.
        """
        boundaries = np.flatnonzero(np.append(marks, True))
        deferred = []
        first, split, last = np.searchsorted(boundaries, pending)
        low, high = split - 1, split + 1
        while len(split):
            windows, window_ids, positions = self._windows(
                data, boundaries[low], boundaries[high]
            )
            local_boundaries = np.flatnonzero(np.append(windows.data, True))
            offsets = boundaries[low] - windows.bounds[:-1]
            edges = np.searchsorted(local_boundaries, windows.bounds)
            first_ends = local_boundaries[edges[:-1] + 1] + offsets
            last_starts = local_boundaries[edges[1:] - 1] + offsets
            left_unstable = self._unsettled(
                data, low > first, boundaries[low - 1], boundaries[low], first_ends
            )
            right_unstable = self._unsettled(
                data,
                high < last,
                last_starts,
                boundaries[high],
                boundaries.take(high + 1, mode="clip"),
            )
            should_expand = left_unstable | (
                right_unstable & (boundaries[high] - boundaries[split] < stride)
            )
            marks[positions[~should_expand[window_ids]]] = windows.data[
                ~should_expand[window_ids]
            ]
            deferred.append(
                [
                    boundaries[indices[right_unstable & ~should_expand]]
                    for indices in (first, high, last)
                ]
            )
            low, high = np.maximum(
                low - left_unstable * (split - low), first
            ), np.minimum(high + right_unstable * (high - split), last)
            first, low, split, high, last = (
                indices[should_expand] for indices in (first, low, split, high, last)
            )
        return np.hstack(deferred)

    def _unsettled(
        self,
        data: np.ndarray,
        mask: np.ndarray,
        starts: np.ndarray,
        boundaries: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Flag the token pairs selected by `mask` whose boundary disappears when the two are encoded together."""
        pairs, _, _ = self._windows(data, starts[mask], stops[mask])
        is_unstable = np.zeros_like(mask)
        is_unstable[mask] = (
            pairs.data[pairs.bounds[:-1] + (boundaries - starts)[mask]] == 0
        )
        return is_unstable

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[PackedByteStrings, np.ndarray, np.ndarray]:
        """Encode each range independently. Return the marks, plus each mark's range index and position in `data`."""
        window_ids, positions = expand_ranges(starts, stops)
        windows = (
            PackedByteStrings(data[positions], np.append(0, np.cumsum(stops - starts)))
            .as_arrow()
            .dictionary_encode()
        )
        distinct = windows.dictionary.to_numpy(zero_copy_only=False)
        marks = [
            (
                self._remembered(window)
                if len(window) <= MEMO_WINDOW_BYTES
                else self._recent(window)
            )
            for window in distinct
        ]
        return (
            PackedByteStrings.of(pa.array(marks, pa.binary()).take(windows.indices)),
            window_ids,
            positions,
        )


def _merged(ranks: Mapping[bytes, int], window: bytes) -> bytes:
    """Apply BPE merges to a window and return its marks. `ends[i]` is the end of the token starting at i, or 0."""
    size, get_rank = len(window), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(window[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for low, high in (prev_starts[start], end), (start, ends[end]):
                if (
                    low >= 0
                    and high <= size
                    and (rank := get_rank(window[low:high])) is not None
                ):
                    heappush(merge_heap, (rank, low, high))
    return bytes(map(bool, ends[:size]))
