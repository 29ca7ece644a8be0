"""Text model interfaces used for matching.

Cheap models process the raw text inside each task, so only short strings are shuffled.
Expensive models embed each distinct text once and join the embeddings to the rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.arrays import lists_to_matrix, normalize_rows
from tieout.functions.text import filled
from tieout.operators.frames import union_by_name
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize

# Digits beyond this depend on floating-point summation order. Rounding makes identical texts score exactly 1.
COSINE_DECIMALS = 14


class TextSpace(Protocol):
    """Computes similarities between the distinct texts of one Arrow batch. `codes` holds each row's text index."""

    codes: np.ndarray

    def against(self, right: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the similarity matrix between the given codes and the `right` codes."""

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the similarity of `left[i]` and `right[i]` for every i."""


class SetSpace(TextSpace, Protocol):
    """A `TextSpace` that uses the cosine similarity of token sets."""

    def sets(self) -> pa.Array:
        """Return the token set of each row."""


@dataclass(frozen=True)
class VectorSpace:
    """A `TextSpace` that uses the cosine similarity of unit (or zero) vectors."""

    codes: np.ndarray
    vectors: np.ndarray

    def against(self, right: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        right_transposed = np.ascontiguousarray(self.vectors[right].T)
        return lambda left: (self.vectors[left] @ right_transposed).round(
            COSINE_DECIMALS
        )

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors[left], self.vectors[right]).round(
            COSINE_DECIMALS
        )


class TextModel(ABC):
    """Scores the similarity of two descriptions from -1 to 1."""

    @abstractmethod
    def scorer(self, descriptions: DataFrame) -> TextScorer:
        """Build a scorer for the texts in column `description`, which may contain nulls and duplicates."""

    def preload(self) -> None:
        """Load any resources that do not depend on the input texts. Called concurrently with seeding."""

    def compare(
        self,
        pairs: DataFrame,
        left: str = "description_bank",
        right: str = "description_check",
        name: str = "text_score",
    ) -> DataFrame:
        """Add column `name` with the similarity of the texts in columns `left` and `right`."""
        scorer = self.scorer(
            pairs.select(F.explode(F.array(left, right)).alias("description"))
        )
        build_space = scorer.space

        @F.arrow_udf("double")
        def compute_similarity(
            left_features: pa.Array, right_features: pa.Array
        ) -> pa.Array:
            space = build_space(pa.concat_arrays([left_features, right_features]))
            return pa.array(
                space.paired(
                    space.codes[: len(left_features)], space.codes[len(left_features) :]
                )
            )

        features_df = scorer.with_features(
            scorer.with_features(pairs, left, "_left"), right, "_right"
        )
        return features_df.withColumn(name, compute_similarity("_left", "_right")).drop(
            "_left", "_right"
        )


@dataclass(frozen=True)
class TextScorer(TextModel):
    """A text model prepared for a specific set of texts.

    Attributes:
        space: Builds a `TextSpace` from a column produced by `with_features`. Runs on executors.
        embeddings: The (`description`, `embedding`) lookup table for features; None if only the text is needed.
        simplify: Returns each text's canonical form (see `gist`). Runs on executors; None if texts are used as is.
        prepare: Preprocesses a description in the JVM into the non-null text passed to Python workers.
        tokens: For set-based cosine similarity, returns a text column's token sets as integer arrays.
            When set, `space` builds a `SetSpace` from the texts.
    """

    space: Callable[[pa.Array], TextSpace]
    embeddings: DataFrame | None = None
    simplify: Callable[[Sequence[str]], list[str]] | None = None
    prepare: Callable[[Column], Column] = filled
    tokens: Callable[[str], Column] | None = None

    def scorer(self, descriptions: DataFrame) -> TextScorer:
        return self

    def gist(self, text_col: str) -> Column:
        """Canonicalize `text_col` by removing whatever the model ignores, leaving its scores unchanged.

        Reference numbers make the cardinality of raw texts grow with the row count. The cardinality of canonical
        texts grows far more slowly, so searches use those.
        """
        simplify = self.simplify
        if simplify is None:
            return filled(F.col(text_col))

        @F.arrow_udf("string")
        def canonicalize(texts: pa.Array) -> pa.Array:
            codes, distinct_texts = factorize_texts(texts)
            return pa.array(simplify(distinct_texts), pa.string()).take(codes)

        return canonicalize(self.prepare(F.col(text_col)))

    def for_gists(self) -> TextScorer:
        """Return a scorer for already canonicalized texts, which do not need `prepare` or `simplify` again."""
        return (
            self
            if self.simplify is None
            else replace(self, simplify=None, prepare=filled)
        )

    def with_features(
        self, df: DataFrame, text_col: str = "text", name: str = "features"
    ) -> DataFrame:
        """Add column `name` with the features of `text_col` that `space` takes as input."""
        df = df.withColumn(name, self.prepare(F.col(text_col)))
        if self.embeddings is None:
            return df
        vectors = self.embeddings.select(
            F.col("description").alias(name), F.col("embedding").alias("_embedding")
        )
        features = F.struct(
            F.col(name).alias("text"), F.col("_embedding").alias("embedding")
        )
        return (
            join_lookup(df, vectors, [name], "left")
            .withColumn(name, features)
            .drop("_embedding")
        )

    def with_shared_features(
        self, inputs: Sequence[DataFrame], keys: Sequence[str]
    ) -> list[DataFrame]:
        """Replace `text` with `features` in each input, for a `space` that receives all rows of a key together.

        Embeddings are far wider than the rows, so they are returned in an extra DataFrame with one row per key and
        distinct text.
        """
        features, embedding_dfs = self.prepare(F.col("text")), []
        if self.embeddings is not None:
            texts = materialize(
                union_by_name(*(df.select(*keys, "text") for df in inputs)).distinct()
            )
            empty_embedding = F.array().cast(
                self.embeddings.schema["embedding"].dataType
            )
            features = F.struct(
                features.alias("text"), empty_embedding.alias("embedding")
            )
            embedding_dfs.append(self.with_features(texts))
        return [
            df.drop("text")
            for df in (
                *(df.withColumn("features", features) for df in inputs),
                *embedding_dfs,
            )
        ]


class EmbeddingModel(TextModel):
    """A model that embeds each text and compares embeddings by cosine similarity."""

    @abstractmethod
    def embed(self, descriptions: DataFrame) -> DataFrame:
        """Return one row per distinct `description` with its `embedding`. Nulls are treated as empty strings."""

    def scorer(self, descriptions: DataFrame) -> TextScorer:
        return TextScorer(
            _build_precomputed_space, materialize(self.embed(descriptions))
        )


class SuppliedEmbeddings(EmbeddingModel):
    """A model backed by a table with one precomputed `embedding` per `description`. Missing texts score 0."""

    def __init__(self, embeddings: DataFrame):
        self._embeddings = embeddings

    def embed(self, descriptions: DataFrame) -> DataFrame:
        return distinct_descriptions(descriptions).join(
            self._embeddings, "description", "left"
        )


def distinct_descriptions(df: DataFrame) -> DataFrame:
    return df.select(filled(F.col("description")).alias("description")).distinct()


def factorize_texts(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Dictionary-encode `texts` into codes and distinct values. Nulls are treated as empty strings."""
    encoded = texts.fill_null("").dictionary_encode()
    return (
        encoded.indices.to_numpy().astype(np.intp),
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
    )


def _build_precomputed_space(features: pa.Array) -> VectorSpace:
    texts, embeddings = features.flatten()
    codes = (
        texts.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.intp)
    )
    by_length_desc = np.argsort(
        -embeddings.value_lengths().fill_null(0).to_numpy(), kind="stable"
    )
    first_row_per_code = by_length_desc[
        np.unique(codes[by_length_desc], return_index=True)[1]
    ]
    return VectorSpace(
        codes, normalize_rows(lists_to_matrix(embeddings.take(first_row_per_code)))
    )
