"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import label_components, column_to_numpy
from tieout.operators.skew import find_skewed_keys, join_lookup
from tieout.operators.tiles import Tile, map_tiles
from tieout.scratch import materialize

MAX_LINKS_PER_TASK = 250_000


def connected_components(
    edges: DataFrame,
    scope: Sequence[str],
    task_links: int = MAX_LINKS_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return the `component` of every `node` that has an edge, for graphs of any diameter.

    `edges` holds the scope columns and node IDs `a` and `b`; each node must belong to one scope. A scope with at most
    `task_links` edges is labeled in a single task. In larger scopes, each node merges into whichever of itself and its
    neighbours has the lowest hash. This shrinks the graph by a constant factor in expectation, so recursion depth is
    logarithmic. It needs only partial aggregation, so nodes can have any degree.
    """
    scope, edges = list(scope), materialize(edges)
    large_scopes = find_skewed_keys(edges, scope, task_links)
    small_scope_edges = join_lookup(edges, large_scopes, scope, "anti")
    small_scope_labels = map_tiles(
        [small_scope_edges],
        scope,
        _label_components,
        computed="node bigint, component bigint",
    )
    if large_scopes.isEmpty():
        return small_scope_labels
    remaining_edges = join_lookup(edges, large_scopes, scope, "semi")
    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(depth), endpoint), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    merge_candidates = remaining_edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    merge_targets = materialize(
        merge_candidates.groupBy("node").agg(F.min("offer")["node"].alias("into"))
    )
    for endpoint in "ab":
        remaining_edges = (
            join_lookup(
                remaining_edges, merge_targets.toDF(endpoint, "into"), [endpoint]
            )
            .withColumn(endpoint, F.col("into"))
            .drop("into")
        )
    contracted_edges = remaining_edges.select(
        *scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    labels = connected_components(
        contracted_edges.filter("a <> b").distinct(), scope, task_links, depth + 1
    )
    large_scope_labels = join_lookup(
        merge_targets, materialize(labels).toDF("into", "component"), ["into"], "left"
    )
    return small_scope_labels.union(
        large_scope_labels.select("node", F.coalesce("component", "into"))
    )


def _label_components(
    batch: pa.RecordBatch, _: Sequence[Tile]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield label_components(column_to_numpy(batch, "a"), column_to_numpy(batch, "b"))
