"""Approximate nearest-neighbour text search using an inverted file (IVF) index of k-means cells.

Each query is compared only with the texts in its nearest cells. The number of cells to probe depends on the data,
so it is calibrated: an exact search on a sample of queries determines the depth that reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import matrix_to_lists, chunk_by_load, normalize_rows
from tieout.config import TileSizes
from tieout.operators.frames import first_n_per_key, rank_top_n_per_key
from tieout.operators.skew import join_lookup
from tieout.operators.text_pairs import STRIP_PAIRS, similarity_strips, build_text_tiles
from tieout.operators.tiles import Tile, map_tiles
from tieout.scratch import materialize
from tieout.session import run_concurrently
from tieout.text.model import EmbeddingModel, TextSpace, distinct_descriptions

TEXTS_PER_CELL = 1024

# Sample sizes for centroid training and recall calibration only. Indexing and search still cover every text.
TRAINING_TEXTS_PER_CELL = 256
CALIBRATION_QUERIES = 1000


class NeighborSearch:
    """Finds the `size` most similar descriptions in `corpus` for each distinct description in `queries`."""

    def __init__(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        model: EmbeddingModel,
        size: int = 5,
        tiles: TileSizes = TileSizes(),
    ):
        self._spark = queries.sparkSession
        self._model = model
        self._size = size
        self._tiles = tiles
        self._scorer = model.scorer(
            queries.select("description").union(corpus.select("description"))
        )
        query_texts, corpus_texts = (
            distinct_descriptions(df)
            .toDF("text")
            .withColumn("gist", self._scorer.gist("text"))
            for df in (queries, corpus)
        )
        # Texts with the same `gist` score identically, so deduplicate queries and keep `size` corpus texts per `gist`.
        self._asked, self._corpus = run_concurrently(
            self._spark,
            lambda: materialize(query_texts),
            lambda: materialize(
                first_n_per_key(corpus_texts, ["gist"], ["text"], size).select("text")
            ),
        )
        self._queries = _distinct_gists(self._asked)

    def exact(self) -> DataFrame:
        """Return `text`, `neighbor`, `text_score` and `neighbor_rank` from a brute-force search of the corpus."""
        return self._for_every_text(self._search_everywhere(self._queries))

    def approximate(
        self, recall: float = 0.96, cell_texts: int = TEXTS_PER_CELL
    ) -> DataFrame:
        """Like `exact`, but find about `recall` of the true neighbours. The returned scores are still exact."""
        centroids = self._train(cell_texts)
        if len(centroids) < 2:
            return self.exact()
        corpus = materialize(self._visits(self._corpus, centroids, 1))
        probes = materialize(
            self._visits(
                self._queries, centroids, self._needed_depth(corpus, centroids, recall)
            )
        )
        return self._for_every_text(self._search(probes, corpus))

    def _for_every_text(self, neighbors: DataFrame) -> DataFrame:
        return join_lookup(
            self._asked,
            materialize(neighbors).withColumnRenamed("text", "gist"),
            ["gist"],
        ).drop("gist")

    def _train(self, cell_texts: int) -> np.ndarray:
        """Train centroids, keeping those with at least `size` texts so that every query finds enough neighbours.

        In a large corpus, cell count and cell size both grow with the square root of the number of texts, which
        balances cell selection against search within cells: ten billion texts give 100,000 centroids to broadcast.
        """
        num_texts = self._corpus.count()
        num_cells = num_texts // max(cell_texts, math.isqrt(num_texts))
        if num_cells < 2:
            return np.empty((0, 0))
        sample = self._corpus.toDF("description").sample(
            min(1.0, num_cells * TRAINING_TEXTS_PER_CELL / num_texts), seed=0
        )
        vectors = materialize(self._model.embed(sample).dropna()).select(
            array_to_vector("embedding").alias("features")
        )
        # Many texts share a vector, and only the row solver handles fewer than k distinct centres.
        kmeans = KMeans(k=num_cells, maxIter=8, initMode="random", seed=0, solver="row")
        centroids = normalize_rows(kmeans.fit(vectors).clusterCenters())
        valid_cells = (
            self._visits(self._corpus, centroids, 1)
            .groupBy("cell")
            .count()
            .filter(F.col("count") >= self._size)
        )
        return centroids[sorted(row.cell for row in valid_cells.collect())]

    def _needed_depth(
        self, corpus: DataFrame, centroids: np.ndarray, recall: float
    ) -> int:
        sampled_texts = materialize(
            self._asked.orderBy(F.xxhash64("text")).limit(CALIBRATION_QUERIES)
        )
        sampled_queries = _distinct_gists(sampled_texts)
        neighbor_cells = corpus.select(F.col("text").alias("neighbor"), "cell")
        neighbor_depths = (
            self._search_everywhere(sampled_queries)
            .join(neighbor_cells, "neighbor")
            .join(
                self._visits(sampled_queries, centroids, len(centroids)),
                ["text", "cell"],
            )
            .join(sampled_texts.select(F.col("gist").alias("text")), "text")
        )
        return 1 + (
            neighbor_depths.agg(F.percentile_approx("depth", recall)).first()[0] or 0
        )

    def _visits(
        self, texts: DataFrame, centroids: np.ndarray, num_cells: int
    ) -> DataFrame:
        """Assign each text to its `num_cells` nearest cells, ranked by zero-based `depth`."""
        build_space = self._scorer.space
        centroids_bc = self._spark.sparkContext.broadcast(centroids)

        @F.arrow_udf("array<int>")
        def nearest_cells(features: pa.Array) -> pa.Array:
            space = build_space(features)
            cell_ids = np.empty((len(space.vectors), num_cells), np.int32)
            for chunk in chunk_by_load(
                np.full(len(cell_ids), len(centroids_bc.value)), STRIP_PAIRS
            ):
                cell_ids[chunk] = np.argsort(
                    -space.vectors[chunk] @ centroids_bc.value.T, axis=1, kind="stable"
                )[:, :num_cells]
            return matrix_to_lists(cell_ids[space.codes])

        ranked_cells = F.posexplode_outer(nearest_cells("features")).alias(
            "depth", "cell"
        )
        return self._scorer.with_features(texts).select("text", ranked_cells)

    def _search_everywhere(self, queries: DataFrame) -> DataFrame:
        return self._search(
            *(texts.withColumn("cell", F.lit(0)) for texts in (queries, self._corpus))
        )

    def _search(self, probes: DataFrame, corpus: DataFrame) -> DataFrame:
        inputs, keys = build_text_tiles(
            probes, corpus, ["cell"], self._scorer, self._tiles
        )
        candidates = map_tiles(
            inputs,
            keys,
            partial(_nearest_in_tiles, self._scorer.space, self._size),
            order=["text"],
            copied=[{"text": "text"}, {"neighbor": "text"}],
            computed="text_score double",
        )
        return rank_top_n_per_key(
            candidates,
            ["text"],
            [F.desc("text_score"), "neighbor"],
            self._size,
            "neighbor_rank",
        )


def _distinct_gists(texts: DataFrame) -> DataFrame:
    return texts.select(F.col("gist").alias("text")).distinct()


def _nearest_in_tiles(
    build_space: Callable[[pa.Array], TextSpace],
    size: int,
    batch: pa.RecordBatch,
    tiles: Sequence[Tile],
) -> Iterator[tuple[np.ndarray, ...]]:
    space = build_space(batch.column("features"))
    for queries, corpus in tiles:
        for start, similarities in similarity_strips(space, queries, corpus):
            row_idx = np.arange(len(similarities))
            for _ in range(min(size, similarities.shape[1])):
                best_idx = similarities.argmax(axis=1)
                yield start + row_idx, corpus.start + best_idx, similarities[
                    row_idx, best_idx
                ]
                similarities[row_idx, best_idx] = -np.inf
