"""A text model backed by a table of word vectors."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.arrays import matrix_to_lists, lists_to_matrix, normalize_rows
from tieout.functions.text import WORD_PATTERN, words
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.text.model import (
    EmbeddingModel,
    TextScorer,
    VectorSpace,
    distinct_descriptions,
    factorize_texts,
)

log = logging.getLogger(__name__)

# Fallback vocabulary entry for texts with no in-vocabulary words.
EMPTY_WORD = "<empty>"
DEFAULT_EMBEDDING_DIM = 64

# Together these limits cap a broadcast vocabulary at about 200 MB.
MAX_BROADCAST_WORDS = 100_000
BROADCAST_EMBEDDING_DIM = 512

_WORDS_PER_BATCH = 2048
_WORD_PATTERN = re.compile(WORD_PATTERN)

# A word-to-index map and an embedding matrix whose last row is zeros. Plain data, so executors can unpickle it.
Vocabulary = tuple[dict[str, int], np.ndarray]

# A text's in-vocabulary words in sorted order, including duplicates.
BagOfWords = tuple[str, ...]


class WordVectorModel(EmbeddingModel):
    """Embeds a description as the L2-normalized sum of its in-vocabulary word vectors.

    `word_vectors` has one `embedding` per lowercase `word`. A vocabulary within the size limits is
    broadcast and applied inside tasks; a larger one is joined on `word`.
    """

    def __init__(
        self, word_vectors: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
    ):
        self._word_vectors = word_vectors.select("word", "embedding")
        self._broadcast_words = broadcast_words

    @cached_property
    def vocabulary(self) -> Broadcast[Vocabulary] | None:
        """The broadcast word vectors, or None if the word count or embedding dimension exceeds its limit."""
        bounded_embedding = F.when(
            F.size("embedding") <= BROADCAST_EMBEDDING_DIM, F.col("embedding")
        )
        table = (
            self._word_vectors.withColumn("embedding", bounded_embedding)
            .limit(self._broadcast_words + 1)
            .toArrow()
        )
        if table.num_rows > self._broadcast_words or table["embedding"].null_count:
            return None
        word_to_index = {
            word: index for index, word in enumerate(table["word"].to_numpy())
        }
        vectors = (
            lists_to_matrix(table["embedding"].combine_chunks())
            if word_to_index
            else np.empty((0, DEFAULT_EMBEDDING_DIM))
        )
        return self._word_vectors.sparkSession.sparkContext.broadcast(
            (word_to_index, np.pad(vectors, ((0, 1), (0, 0))))
        )

    def preload(self) -> None:
        if self.vocabulary is None:
            log.info("the vocabulary is too large to broadcast and will be joined")

    def scorer(self, descriptions: DataFrame) -> TextScorer:
        if self.vocabulary is None:
            return super().scorer(descriptions)
        return TextScorer(
            partial(_build_vector_space, self.vocabulary),
            simplify=partial(_canonicalize_texts, self.vocabulary),
            prepare=_join_words,
        )

    def embed(self, descriptions: DataFrame) -> DataFrame:
        """Return one row per distinct `description` with its `known_words` count and its `embedding`."""
        texts = distinct_descriptions(descriptions)
        vocabulary = self.vocabulary
        if vocabulary is None:
            return self._embed_by_join(texts)

        @F.arrow_udf("known_words int, embedding array<double>")
        def embed_batch(batch: pa.Array) -> pa.Array:
            bags = _to_bags_of_words(vocabulary, batch.to_numpy(zero_copy_only=False))
            columns = [
                pa.array(map(len, bags), pa.int32()),
                matrix_to_lists(_vectors(vocabulary, bags)),
            ]
            return pa.StructArray.from_arrays(columns, ["known_words", "embedding"])

        vectors = texts.withColumn(
            "embedded", embed_batch(_join_words(F.col("description")))
        )
        return vectors.select("description", "embedded.*")

    def encoder_loader(self) -> Callable[[], Callable[[Sequence[str]], np.ndarray]]:
        """Return an encoder loader for this model that can be passed to `SentenceModel`."""
        vocabulary = self.vocabulary
        if vocabulary is None:
            raise ValueError("the vocabulary is too large to be loaded by each worker")

        def encode(texts: Sequence[str]) -> np.ndarray:
            return _vectors(
                vocabulary,
                _to_bags_of_words(
                    vocabulary,
                    [" ".join(_WORD_PATTERN.findall(text)).lower() for text in texts],
                ),
            )

        return lambda: encode

    def _embed_by_join(self, texts: DataFrame) -> DataFrame:
        embedding_dim = len(self._word_vectors.first().embedding)
        fallback_row = self._word_vectors.filter(F.col("word") == EMPTY_WORD).first()
        fallback = F.lit(
            fallback_row.embedding if fallback_row else [0.0] * embedding_dim
        )
        texts_with_id = materialize(
            texts.withColumn("text_id", F.monotonically_increasing_id())
        )
        sums = (
            texts_with_id.select(
                "text_id", F.explode(words(F.col("description"))).alias("word")
            )
            .transform(join_lookup, self._word_vectors, ["word"])
            .groupBy("text_id")
            .agg(
                F.count("*").cast("int").alias("known_words"),
                F.array(
                    *(F.sum(F.col("embedding")[i]) for i in range(embedding_dim))
                ).alias("vector"),
            )
        )
        normalize_udf = F.arrow_udf(_normalize_vectors, "array<double>")
        return texts_with_id.join(sums, "text_id", "left").select(
            "description",
            F.nvl(F.col("known_words"), F.lit(0)).alias("known_words"),
            normalize_udf(F.nvl(F.col("vector"), fallback)).alias("embedding"),
        )


def _join_words(description: Column) -> Column:
    """Join the lowercased words with spaces. Unlike word arrays, strings can be deduplicated in one vectorized call."""
    return F.lower(
        F.concat_ws(" ", F.regexp_extract_all(description, F.lit(WORD_PATTERN), 0))
    )


def _to_bags_of_words(
    vocabulary: Broadcast[Vocabulary], normalized_texts: Sequence[str]
) -> list[BagOfWords]:
    in_vocabulary = vocabulary.value[0].__contains__
    return [
        tuple(sorted(filter(in_vocabulary, text.split()))) for text in normalized_texts
    ]


def _vectors(
    vocabulary: Broadcast[Vocabulary], bags: Sequence[BagOfWords]
) -> np.ndarray:
    """Return the unit vector of each bag of words. Bags of equal size are summed together in bounded chunks."""
    word_to_index, vectors = vocabulary.value
    sizes = np.array([len(bag) for bag in bags], np.intp)
    sums = np.zeros((len(bags), vectors.shape[1]))
    word_indices = np.array(
        [word_to_index[word] for bag in bags for word in bag], np.intp
    )
    starts = np.cumsum(sizes) - sizes
    sums[sizes == 0] = vectors[word_to_index.get(EMPTY_WORD, -1)]
    for size in np.unique(sizes[sizes > 0]):
        for bag_indices in _split_into_chunks(
            np.flatnonzero(sizes == size), max(1, _WORDS_PER_BATCH // size)
        ):
            for positions in _split_into_chunks(np.arange(size), _WORDS_PER_BATCH):
                sums[bag_indices] += vectors[
                    word_indices[positions[:, None] + starts[bag_indices]]
                ].sum(axis=0, dtype=np.float64)
    return normalize_rows(sums)


def _split_into_chunks(values: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return np.split(values, range(chunk_size, len(values), chunk_size))


def _build_vector_space(
    vocabulary: Broadcast[Vocabulary], texts: pa.Array
) -> VectorSpace:
    """Build a `VectorSpace` in which texts with the same bag of words share one code."""
    codes, distinct_texts = factorize_texts(texts)
    bag_to_code: dict[BagOfWords, int] = {}
    bag_codes = np.array(
        [
            bag_to_code.setdefault(bag, len(bag_to_code))
            for bag in _to_bags_of_words(vocabulary, distinct_texts)
        ],
        np.intp,
    )
    return VectorSpace(bag_codes[codes], _vectors(vocabulary, list(bag_to_code)))


def _canonicalize_texts(
    vocabulary: Broadcast[Vocabulary], texts: Sequence[str]
) -> list[str]:
    return [" ".join(bag) for bag in _to_bags_of_words(vocabulary, texts)]


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    return matrix_to_lists(normalize_rows(lists_to_matrix(vectors)))
