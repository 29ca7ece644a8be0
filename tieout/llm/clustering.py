"""Lloyd's k-means on integer vectors, sharded by dimension.

The vector matrix is split into *tiles* by row block and column *shard*. Each task processes tiles from one shard and
needs only the matching slice of the centroids. Squared distance is additive over dimensions, so each iteration

1. computes each tile's partial distances to its centroid slice,
2. sums the partial distances per block with `reduceByKey` and assigns each row to its nearest centroid,
3. joins those labels back to the block's tiles, from which each shard updates its centroid slice.

The vectors are shuffled once. All arithmetic is exact, so the result is independent of the tiling. Vectors are never
grouped by cluster, so uneven cluster sizes do not cause skew.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import lists_to_matrix
from tieout.scratch import materialize, release

SHARD_WIDTH = 16

# Target element counts for one tile's partial distances and for all the tiles in one task.
ELEMENTS_PER_TILE = 2**16
ELEMENTS_PER_TASK = 2**24

# Centroids are broadcast one slice at a time. This caps the element count across all slices (256 MiB).
MAX_CENTROID_ELEMENTS = 2**25


class Clustering(NamedTuple):
    """The result of `cluster_vectors`. A distance or inertia that overflows a long is null.

    Attributes:
        members: One row per vector: `vec_id`, `cluster` and the squared `distance` to its centroid.
        centroids: One row per cluster: `cluster`, `centroid`, `vectors` (count) and `inertia` (sum of distances).
    """

    members: DataFrame
    centroids: DataFrame


def quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` as floor(scale * x) clamped to the range of a long.

    Drops embeddings that are null, have the wrong length, or contain a null or non-finite component.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = (F.size(components) == dimensions) & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    seed: int = 1,
    shard_width: int = SHARD_WIDTH,
) -> Clustering:
    """Run `rounds` k-means iterations and a final assignment step on `vec_id` and `vector`, as output by `quantize`.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`; null ids sort last and ties
    are broken by vector. There are never more centroids than vectors, so empty input yields none. Each vector is
    assigned to the nearest centroid, with ties going to the lowest cluster id. Each centroid is updated to the floor
    of its cluster's mean, or left unchanged if the cluster is empty. Duplicate rows are counted and preserved; other
    columns are ignored. Vectors that are null, empty or contain a null are dropped; the rest must have equal length.
    """
    if clusters < 1 or shard_width < 1 or rounds < 0:
        raise ValueError(
            "clusters and shard_width must be positive, and rounds must not be negative"
        )
    spark = vectors.sparkSession
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    vectors = vectors.filter("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    centroids = _init_centroids(vectors, clusters, seed)
    members = spark.createDataFrame([], "vec_id long, cluster int, distance long")
    if centroids.size:
        shard_bounds = range(shard_width, centroids.shape[1], shard_width)
        checked = f"if(size(vector) = {centroids.shape[1]}, vector, raise_error('vectors differ in length')) AS vector"
        vectors = vectors.selectExpr("vec_id", checked)
        blocks = _store_blocks(
            vectors,
            shard_bounds,
            max(1, ELEMENTS_PER_TILE // max(clusters, shard_width)),
        )
        shards = _Shards(blocks, len(shard_bounds) + 1, shard_width)
        slices = np.hsplit(centroids, shard_bounds)
        for _ in range(rounds):
            slices = shards.moved(slices)
        members = materialize(shards.members(slices))
        centroids = np.hstack(slices)
        release(blocks)
    return Clustering(members, _summarize_clusters(centroids, members))


class _Shards:
    """Tiles keyed by `block * shards + shard` and partitioned so that each task processes a single shard."""

    def __init__(self, blocks: DataFrame, shards: int, shard_width: int):
        row_count = blocks.agg(F.sum("rows")).first()[0]
        self._blocks, self._shards = blocks, shards
        # Partitions per shard. Block ids differ by powers of two, so this must be odd to distribute them evenly.
        self._lanes = math.ceil(row_count * shard_width / ELEMENTS_PER_TASK) | 1
        tiles = blocks.select("block", F.posexplode("tiles")).rdd.map(
            partial(_deserialize_keyed_tile, shards)
        )
        self._tiles = tiles.partitionBy(self._lanes * shards)

    def moved(self, slices: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Run one k-means iteration and return the updated centroid slices."""
        shards = self._shards
        broadcasts = self._share(slices)
        n_tasks = self._tiles.getNumPartitions()
        labels = (
            self._nearest(broadcasts)
            .flatMap(partial(_replicate_to_shards, shards))
            .partitionBy(n_tasks)
        )
        totals = self._tiles.join(labels, n_tasks).map(
            partial(_tile_totals, shards, len(slices[0]))
        )
        updated = (
            totals.reduceByKey(_add_exact, shards)
            .map(partial(_update_centroid_slice, broadcasts))
            .collectAsMap()
        )
        for broadcast in broadcasts:
            broadcast.destroy()
        return [updated[shard] for shard in range(shards)]

    def members(self, slices: Sequence[np.ndarray]) -> DataFrame:
        nearest = self._nearest(self._share(slices)).map(_as_row)
        assignments = nearest.toDF(
            "block long, cluster array<int>, distance array<long>"
        )
        joined = self._blocks.select("block", "vec_id").join(assignments, "block")
        return joined.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance")))

    def _share(self, slices: Sequence[np.ndarray]) -> list[Broadcast]:
        return [
            self._tiles.context.broadcast(centroid_slice) for centroid_slice in slices
        ]

    def _nearest(self, slices: Sequence[Broadcast]) -> RDD:
        """Return each row's nearest centroid index and squared distance, keyed by block."""
        distances = self._tiles.map(partial(_partial_distances, slices)).reduceByKey(
            _add_exact, self._lanes * self._shards
        )
        return distances.mapValues(
            lambda matrix: (_downcast(matrix.argmin(axis=1)), matrix.min(axis=1))
        )


def _init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    for (dimensions,) in vectors.select(F.size("vector")).take(1):
        if clusters * dimensions > MAX_CENTROID_ELEMENTS:
            raise ValueError(
                f"{clusters} centroids of {dimensions} dimensions are too many to broadcast"
            )
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        vectors.orderBy(sort_key.asc_nulls_last(), "vector").limit(clusters).collect()
    )
    if len({len(row.vector) for row in sample}) > 1:
        raise ValueError("vectors differ in length")
    return np.array([row.vector for row in sample], np.int64)


def _store_blocks(
    vectors: DataFrame, shard_bounds: Sequence[int], block_rows: int
) -> DataFrame:
    """Materialize one row per `block` with its ids and `tiles`, so that blocks are stable across task retries."""

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                ids, values = batch.slice(start, block_rows).columns
                tiles = [
                    _serialize_tile(tile)
                    for tile in np.hsplit(lists_to_matrix(values), shard_bounds)
                ]
                block = {
                    "vec_id": pa.ListArray.from_arrays([0, len(ids)], ids),
                    "rows": [len(ids)],
                    "tiles": [tiles],
                }
                yield pa.record_batch(block)

    blocks = vectors.mapInArrow(
        split_into_blocks, "vec_id array<long>, rows long, tiles array<binary>"
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _summarize_clusters(centroids: np.ndarray, members: DataFrame) -> DataFrame:
    columns = {
        "cluster": range(len(centroids)),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
    }
    centroids_df = members.sparkSession.createDataFrame(
        pa.table(columns), "cluster int, centroid array<long>"
    )
    inertia = F.when(F.count("distance") == F.count("*"), F.try_sum("distance"))
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("vectors"), inertia.alias("inertia")
    )
    return centroids_df.join(cluster_stats, "cluster", "left").selectExpr(
        "cluster",
        "centroid",
        "nvl(vectors, 0) AS vectors",
        "nvl2(vectors, inertia, 0) AS inertia",
    )


def _serialize_tile(tile: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), _downcast(tile))
    return buffer.getvalue()


def _deserialize_keyed_tile(
    shards: int, stored: tuple[int, int, bytes]
) -> tuple[int, np.ndarray]:
    block, shard, payload = stored
    return block * shards + shard, np.load(io.BytesIO(payload))


def _partial_distances(
    slices: Sequence[Broadcast], keyed: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    (block, shard), tile = divmod(keyed[0], len(slices)), keyed[1]
    centroids = slices[shard].value
    tile, centroids = _to_exact_dtype(
        tile.shape[1] * (_max_abs(tile) + _max_abs(centroids)) ** 2, tile, centroids
    )
    return block, _downcast(
        (tile**2).sum(axis=1)[:, None]
        - 2 * (tile @ centroids.T)
        + (centroids**2).sum(axis=1)
    )


def _replicate_to_shards(
    shards: int, nearest: tuple[int, tuple[np.ndarray, np.ndarray]]
) -> list[tuple[int, np.ndarray]]:
    block, (labels, _) = nearest
    return [(block * shards + shard, labels) for shard in range(shards)]


def _tile_totals(
    shards: int, clusters: int, joined: tuple[int, tuple[np.ndarray, ...]]
) -> tuple[int, np.ndarray]:
    """Return a tile's per-cluster component sums, keyed by shard, with the vector count in the last column."""
    key, (tile, labels) = joined
    (padded,) = _to_exact_dtype(
        len(tile) * (_max_abs(tile) + 1),
        np.pad(tile, ((0, 0), (0, 1)), constant_values=1),
    )
    totals = np.zeros((clusters, padded.shape[1]), padded.dtype)
    np.add.at(totals, labels, padded)
    return key % shards, _downcast(totals)


def _update_centroid_slice(
    slices: Sequence[Broadcast], keyed: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    shard, totals = keyed
    sums, counts = totals[:, :-1], totals[:, -1:]
    return shard, np.where(
        counts > 0, sums // np.maximum(counts, 1), slices[shard].value
    ).astype(np.int64)


def _as_row(nearest: tuple[int, tuple[np.ndarray, np.ndarray]]) -> tuple:
    block, (labels, distances) = nearest
    return (
        block,
        labels.tolist(),
        [distance if distance < 2**63 else None for distance in distances.tolist()],
    )


def _add_exact(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _downcast(
        np.add(*_to_exact_dtype(_max_abs(one) + _max_abs(other), one, other))
    )


def _to_exact_dtype(limit: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Cast to a dtype that is exact for integers up to `limit`: float64 for speed if possible, else Python ints."""
    return [
        values.astype(np.float64 if limit <= 2**53 else object) for values in arrays
    ]


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest dtype that fits, to reduce shuffle size."""
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1))
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
