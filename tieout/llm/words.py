"""Word and n-gram helpers: Spark column expressions and executor-side hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tieout.arrays import chunk_by_load

# A run of non-whitespace. Java regexes treat only ASCII space, tabs, line endings and form feed as whitespace.
WORD_PATTERN = r"\S+"

# The seed used by Spark's xxhash64, and the odd multiplier (2^64 / golden ratio) for the rolling hash.
HASH_SEED = 42
ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)

# Number of words a task processes at a time.
WORDS_PER_CHUNK = 500_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless the session already sets a limit. Batches use off-heap memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "8m")


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of `pattern`."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_ngrams(words: Column, n: int) -> Column:
    """Return the word n-grams as an array of structs, or an empty array if there are fewer than `n` words."""
    num_ngrams = F.greatest(F.size(words) - (n - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice(words, offset + 1, num_ngrams) for offset in range(n))
    )


class WordChunk(NamedTuple):
    """Dictionary-encoded words of consecutive texts: word i is `vocabulary[codes[i]]`, from text `owners[i]`."""

    rows: slice
    lengths: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def iter_word_chunks(
    word_lists: pa.Array, words_per_chunk: int = WORDS_PER_CHUNK
) -> Iterator[WordChunk]:
    """Split a batch of non-null word lists into chunks of whole texts to limit memory use."""
    lengths = word_lists.value_lengths().to_numpy()
    for rows in chunk_by_load(lengths, words_per_chunk):
        words = word_lists[rows].flatten().dictionary_encode()
        text_indices = np.repeat(np.arange(rows.stop - rows.start), lengths[rows])
        yield WordChunk(
            rows,
            lengths[rows],
            words.dictionary,
            words.indices.to_numpy(),
            text_indices,
        )


def hash_strings(strings: Iterable[str | bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(HASH_SEED)), np.uint64
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` unsigned values."""
    hashes = np.full(max(len(values) - window_size + 1, 0), window_size, np.uint64)
    for offset in range(window_size):
        hashes *= ROLLING_BASE
        hashes += values[offset : offset + len(hashes)]
    return hashes


def same_owner_mask(text_indices: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the sliding windows that lie within one text. `text_indices` must be sorted ascending."""
    text_at_end = text_indices[window_size - 1 :]
    return text_indices[: len(text_at_end)] == text_at_end
