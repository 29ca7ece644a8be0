"""Pairwise similarity of distinct texts, computed as matrix products over bounded tiles.

Tasks emit only qualifying pairs. There are far fewer distinct texts than rows, and their count grows more slowly. When
it is still high, `near_text_tiles` indexes or clusters the texts and prunes tiles that cannot contain a qualifying pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import filterfalse, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.arrays import chunk_by_load, label_components, column_to_numpy
from tieout.config import MatchConfig, TileSizes
from tieout.functions.scores import SCORE_PLACES
from tieout.functions.text import filled
from tieout.operators.components import connected_components
from tieout.operators.frames import first_n_per_key, union_by_name
from tieout.operators.ledgers import BANK, REGISTER, on_side
from tieout.operators.prefix_index import (
    TOKEN_LIST_COLUMN,
    ROOT_LIST_ID,
    build_posting_lists,
)
from tieout.operators.set_pairs import find_similar_sets
from tieout.operators.skew import find_skewed_keys, join_lookup, salt_skewed_keys
from tieout.operators.tiles import Kernel, Tile, map_tiles, identity_mapping
from tieout.scratch import materialize, inline_or_materialize
from tieout.session import run_concurrently
from tieout.text.model import SetSpace, TextModel, TextScorer, TextSpace

STRIP_PAIRS = 262_144
MAX_TOKENS_PER_BATCH = 1_000_000

# Tiles with at most this many pairs are compared by brute force, as indexing is not worth the overhead.
MAX_SCANNED_PAIRS = 4096

# Texts beyond this angle from every pivot go into a separate outlier cluster to avoid inflating cluster radii.
OUTLIER_ANGLE = math.pi / 4

# Added to every angle bound so that floating-point error and rounding never prune a qualifying pair.
ANGLE_TOLERANCE = 1e-4


def build_text_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    scorer: TextScorer,
    sizes: TileSizes,
    right_by: str = "text",
) -> tuple[list[DataFrame], list[str]]:
    """Return `map_tiles` inputs and keys that pair each `left` text once with each `right` text of the same key.

    Right rows with the same `right_by` value are kept in the same tile.
    """
    skewed_left, skewed_right = run_concurrently(
        left.sparkSession,
        lambda: find_skewed_keys(left, keys, sizes.seekers),
        lambda: find_skewed_keys(right, keys, sizes.candidates),
    )
    left, right = scorer.with_features(left), scorer.with_features(right)
    left, right = salt_skewed_keys(
        left, [right], keys, "text", sizes.seekers, "left_salt", skewed_left
    )
    right, left = salt_skewed_keys(
        right, [left], keys, right_by, sizes.candidates, "right_salt", skewed_right
    )
    return [left, right], [*keys, "left_salt", "right_salt"]


def near_text_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    scorer: TextScorer,
    sizes: TileSizes,
    right_by: str = "text",
) -> tuple[list[DataFrame], list[str]]:
    """Like `build_text_tiles`, but may prune pairs below the left text's minimum similarity (the `need` column).

    For keys with many pairs, token sets are first partitioned with `prefix_index`, which can produce duplicate pairs.
    Groups that are still very large are clustered.
    """
    large_keys = _find_large_keys(left, right, keys, sizes)
    if scorer.tokens and not large_keys.isEmpty():
        left, right = _assign_posting_lists(
            left, right, keys, large_keys, scorer, sizes
        )
        keys = [*keys, TOKEN_LIST_COLUMN]
        large_keys = _find_large_keys(left, right, keys, sizes)
    keys_to_cluster = large_keys.filter(
        F.col("pairs") > sizes.unpruned_blocks * sizes.candidates**2
    )
    return _build_cluster_tiles(
        left, right, keys, keys_to_cluster, scorer, sizes, right_by
    )


def similarity_strips(
    space: TextSpace, left: slice, right: slice
) -> Iterator[tuple[int, np.ndarray]]:
    """For each strip of left texts, yield its batch offset and its similarity matrix against the right texts."""
    if left.start == left.stop or right.start == right.stop:
        return
    similarity_fn = space.against(space.codes[right])
    strip_height = max(1, STRIP_PAIRS // (right.stop - right.start))
    for start in range(left.start, left.stop, strip_height):
        yield start, similarity_fn(
            space.codes[start : min(start + strip_height, left.stop)]
        )


def join_similar_texts(
    stacked_df: DataFrame, model: TextModel, config: MatchConfig
) -> DataFrame:
    """Return the bank and register description pairs in each scope that meet the threshold on text score alone.

    Only distinct gists are compared. Qualifying pairs are then joined back to the original descriptions.
    """
    scope = list(config.scope)
    scorer = model.scorer(stacked_df)
    texts = _count_descriptions(stacked_df, scope, scorer)
    min_similarity = _min_similarity(config)
    bank, register = (
        texts.filter(on_side(side)).drop("side") for side in (BANK, REGISTER)
    )
    bank_gists, register_gists = (
        materialize(df.select(*scope, "text").distinct()) for df in (bank, register)
    )
    build_tiles, kernel = (
        (_build_set_tiles, _find_similar_set_pairs)
        if scorer.tokens and min_similarity > 0
        else (near_text_tiles, _find_similar_text_pairs)
    )
    similar_pairs = map_tiles(
        *build_tiles(
            bank_gists.withColumn("need", F.lit(min_similarity)),
            register_gists,
            scope,
            scorer,
            config.tiles,
        ),
        partial(kernel, scorer.space, min_similarity),
        copied=[
            {**identity_mapping(*scope), "bank_gist": "text"},
            {"register_gist": "text"},
        ],
        computed="text_score double",
    )
    if scorer.tokens:
        similar_pairs = similar_pairs.distinct()
    bank = bank.toDF(*scope, "description_bank", "bank_rows", "bank_gist")
    register = register.toDF(
        *scope, "description_check", "register_rows", "register_gist"
    )
    bank_matches = materialize(
        join_lookup(bank, materialize(similar_pairs), [*scope, "bank_gist"])
    )
    return join_lookup(bank_matches, register, [*scope, "register_gist"]).select(
        *scope,
        "description_bank",
        "description_check",
        "text_score",
        "bank_rows",
        "register_rows",
    )


def link_similar_texts(
    stacked_df: DataFrame, model: TextModel, config: MatchConfig
) -> DataFrame:
    """Aggregate the pairs of `join_similar_texts` to one row per scope, `side` and `description`.

    Each text has a row count (`ledger_rows`), a pair count (`links`) and a `class_id`, which is the minimum SHA-256 of
    `side:description` in its connected component. The number of pairs grows quadratically among mutually similar
    texts, so pairs are counted in the task that finds them to avoid shuffling them.
    """
    scope = list(config.scope)
    scorer = model.scorer(stacked_df)
    texts = _count_descriptions(stacked_df, scope, scorer)
    min_similarity = _min_similarity(config)
    gist_keys = [*scope, "side", "text"]
    gists = texts.groupBy(*gist_keys).agg(F.count("*").alias("wordings"))
    gists = materialize(gists.withColumn("node", F.monotonically_increasing_id()))
    use_index = scorer.tokens and min_similarity > 0
    sizes, kernel = (
        (_indexed_tile_sizes(config.tiles), _find_similar_set_pairs)
        if use_index
        else (config.tiles, _find_similar_text_pairs)
    )
    partial_links = map_tiles(
        *build_text_tiles(
            *(gists.filter(on_side(side)).drop("side") for side in (BANK, REGISTER)),
            scope,
            scorer,
            sizes,
        ),
        partial(_count_links, partial(kernel, scorer.space, min_similarity)),
        copied=[{**identity_mapping(*scope), "a": "node"}, {"b": "node"}],
        computed="links bigint",
    )
    partial_links = materialize(partial_links)
    link_counts = partial_links.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        partial_links.filter("a <> b").drop("links"), scope
    )
    linked_gists = materialize(
        gists.join(link_counts, "node")
        .join(components, "node")
        .select(*gist_keys, "links", "component")
    )
    texts = materialize(
        join_lookup(texts, linked_gists, gist_keys, "left").drop("text")
    )
    text_hash = F.sha2(F.concat_ws(":", "side", "description"), 256)
    is_isolated = F.col("component").isNull()
    class_ids = materialize(
        texts.filter(~is_isolated)
        .groupBy("component")
        .agg(F.min(text_hash).alias("class_id"))
    )
    return union_by_name(
        join_lookup(texts.filter(~is_isolated), class_ids, ["component"]),
        texts.filter(is_isolated).withColumns(
            {"class_id": text_hash, "links": F.lit(0)}
        ),
    ).select(
        *scope,
        "side",
        "description",
        F.col("count").alias("ledger_rows"),
        "class_id",
        "links",
    )


def _count_descriptions(
    stacked_df: DataFrame, scope: Sequence[str], scorer: TextScorer
) -> DataFrame:
    """Count rows per scope, side and description, and add each description's gist as `text`."""
    counts = stacked_df.groupBy(
        *scope, "side", filled(F.col("description")).alias("description")
    ).count()
    return materialize(counts.withColumn("text", scorer.gist("description")))


def _min_similarity(config: MatchConfig) -> float:
    return round(config.threshold / config.weights.text, SCORE_PLACES)


def _build_set_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    scorer: TextScorer,
    sizes: TileSizes,
) -> tuple[list[DataFrame], list[str]]:
    """Build large tiles for a kernel that indexes token sets locally, so that texts are shuffled instead of tokens.

    A key is first split into posting lists only if both sides span so many tiles that replication would cost more.
    """
    skewed_left, skewed_right = (
        find_skewed_keys(df, keys, sizes.unpruned_blocks * sizes.indexed)
        for df in (left, right)
    )
    if not (
        large_keys := inline_or_materialize(
            skewed_left.join(skewed_right, list(keys), "semi")
        )
    ).isEmpty():
        left, right = _assign_posting_lists(
            left, right, keys, large_keys, scorer, sizes
        )
        keys = [*keys, TOKEN_LIST_COLUMN]
    return build_text_tiles(left, right, keys, scorer, _indexed_tile_sizes(sizes))


def _indexed_tile_sizes(sizes: TileSizes) -> TileSizes:
    return replace(
        sizes,
        seekers=max(sizes.seekers, sizes.indexed),
        candidates=max(sizes.candidates, sizes.indexed),
    )


def _find_large_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], sizes: TileSizes
) -> DataFrame:
    combined = union_by_name(
        left.select(*keys, F.lit(1).alias("lefts")),
        right.select(*keys, F.lit(1).alias("rights"), "text"),
    )
    agg_exprs = (
        "double(count(lefts)) * count(rights) AS pairs",
        "count(rights) AS rights",
        "min(hash(text)) AS least",
    )
    return inline_or_materialize(
        combined.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .filter(F.col("pairs") > sizes.candidates**2)
    )


def _assign_posting_lists(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    large_keys: DataFrame,
    scorer: TextScorer,
    sizes: TileSizes,
) -> list[DataFrame]:
    """Replicate each row of `large_keys` once per posting list that contains its text. Other keys use the root list."""
    large_left, large_right = (
        join_lookup(df, large_keys, keys, "semi") for df in (left, right)
    )
    texts = (
        large_left.select(*keys, "text", "need"),
        large_right.select(*keys, "text").distinct(),
    )
    postings = build_posting_lists(
        *texts, keys, scorer.tokens, posting_pairs=sizes.block
    )

    def join_postings(df: DataFrame, is_left: bool) -> DataFrame:
        unindexed = join_lookup(df, large_keys, keys, "anti").withColumn(
            TOKEN_LIST_COLUMN, F.lit(ROOT_LIST_ID)
        )
        side_postings = postings.filter(F.col("is_left") == is_left).drop("is_left")
        return materialize(
            union_by_name(join_lookup(df, side_postings, [*keys, "text"]), unindexed)
        )

    return run_concurrently(
        left.sparkSession,
        partial(join_postings, left, True),
        partial(join_postings, right, False),
    )


def _build_cluster_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    large_keys: DataFrame,
    scorer: TextScorer,
    sizes: TileSizes,
    right_by: str,
) -> tuple[list[DataFrame], list[str]]:
    """Build tiles by clustering the n right texts of each large key around roughly sqrt(n) pivots.

    Similarities are cosines, so angles obey the triangle inequality: a cluster is pruned for a left text if the angle
    to the pivot exceeds the cluster's radius by more than the text's maximum allowed angle.
    """
    if large_keys.isEmpty():
        return build_text_tiles(left, right, keys, scorer, sizes, right_by)

    def compare_to_pivots(
        texts: DataFrame, pivots: DataFrame, kernel: Callable
    ) -> DataFrame:
        tiles = build_text_tiles(texts, materialize(pivots), keys, scorer, sizes)
        copied = [identity_mapping(*texts.columns), {"pivot": "text"}]
        return map_tiles(
            *tiles,
            partial(kernel, scorer.space),
            copied=copied,
            computed="angle double",
        )

    right_texts = materialize(
        join_lookup(right.select(*keys, "text").distinct(), large_keys, keys)
    )
    is_pivot = f"(bigint(hash(text)) - least) % greatest({sizes.block}, ceil(sqrt(rights))) = 0"
    nearest = compare_to_pivots(
        right_texts.select(*keys, "text"),
        right_texts.filter(is_pivot).select(*keys, "text"),
        _nearest_pivots,
    )
    assignments = materialize(
        first_n_per_key(nearest, [*keys, "text"], ["angle", "pivot"]).filter(
            F.col("angle") <= OUTLIER_ANGLE
        )
    )
    clusters = assignments.groupBy(*keys, F.col("pivot").alias("text")).agg(
        F.max("angle").alias("radius")
    )
    probes = union_by_name(
        left,
        compare_to_pivots(
            join_lookup(left, large_keys, keys, "semi"), clusters, _pivots_within_radius
        ),
    )
    cluster_id = F.xxhash64("pivot", F.col("pivot").isNull())
    clustered_inputs = (
        materialize(df.withColumn("cluster", cluster_id).drop("pivot", "angle"))
        for df in (probes, join_lookup(right, assignments, [*keys, "text"], "left"))
    )
    return build_text_tiles(
        *clustered_inputs, [*keys, "cluster"], scorer, sizes, right_by
    )


def _find_similar_text_pairs(
    build_space: Callable[[pa.Array], TextSpace],
    least: float,
    batch: pa.RecordBatch,
    tiles: Sequence[Tile],
) -> Iterator[tuple[np.ndarray, ...]]:
    space = build_space(batch.column("features"))
    for left, right in tiles:
        for start, similarities in similarity_strips(space, left, right):
            scores = similarities.round(SCORE_PLACES)
            row, column = np.nonzero(scores >= least)
            yield start + row, right.start + column, scores[row, column]


def _find_similar_set_pairs(
    build_space: Callable[[pa.Array], SetSpace],
    least: float,
    batch: pa.RecordBatch,
    tiles: Sequence[Tile],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Kernel: like `_find_similar_text_pairs`, but for token sets, which are indexed in bounded chunks."""
    texts = batch.column("features")
    lengths = pc.binary_length(texts).to_numpy()

    def build_chunks(rows: slice) -> list[tuple[np.ndarray, pa.Array]]:
        by_length = rows.start + np.argsort(lengths[rows])
        chunks = (
            by_length[chunk]
            for chunk in chunk_by_load(lengths[by_length], MAX_TOKENS_PER_BATCH)
        )
        return [(chunk, build_space(texts.take(chunk)).sets()) for chunk in chunks]

    def is_small(tile: Tile) -> bool:
        return math.prod(rows.stop - rows.start for rows in tile) <= MAX_SCANNED_PAIRS

    if small_tiles := list(filter(is_small, tiles)):
        yield from _find_similar_text_pairs(build_space, least, batch, small_tiles)
    for tile in filterfalse(is_small, tiles):
        for (left, left_sets), (right, right_sets) in product(*map(build_chunks, tile)):
            for left_idx, right_idx, scores in find_similar_sets(
                left_sets, right_sets, least
            ):
                yield left[left_idx], right[right_idx], scores


def _count_links(
    find_pairs: Kernel, batch: pa.RecordBatch, tiles: Sequence[Tile]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Kernel: yield each paired gist, its component root within the batch, and the number of texts it pairs with."""
    description_counts = column_to_numpy(batch, "wordings")
    link_counts = np.zeros(batch.num_rows, np.int64)
    roots = np.arange(batch.num_rows)
    for left_idx, right_idx, _ in find_pairs(batch, tiles):
        np.add.at(link_counts, left_idx, description_counts[right_idx])
        np.add.at(link_counts, right_idx, description_counts[left_idx])
        if (needs_merge := roots[left_idx] != roots[right_idx]).any():
            old_roots, new_roots = label_components(
                roots[left_idx[needs_merge]], roots[right_idx[needs_merge]]
            )
            roots[old_roots] = new_roots
            roots = roots[roots]
    linked_idx = np.flatnonzero(link_counts)
    yield linked_idx, roots[linked_idx], link_counts[linked_idx]


def _nearest_pivots(
    build_space: Callable[[pa.Array], TextSpace],
    batch: pa.RecordBatch,
    tiles: Sequence[Tile],
) -> Iterator[tuple[np.ndarray, ...]]:
    space = build_space(batch.column("features"))
    for texts, pivots in tiles:
        for start, cosines in similarity_strips(space, texts, pivots):
            yield start + np.arange(len(cosines)), pivots.start + cosines.argmax(
                axis=1
            ), _angles(cosines.max(axis=1))


def _pivots_within_radius(
    build_space: Callable[[pa.Array], TextSpace],
    batch: pa.RecordBatch,
    tiles: Sequence[Tile],
) -> Iterator[tuple[np.ndarray, ...]]:
    space = build_space(batch.column("features"))
    max_angles = _angles(column_to_numpy(batch, "need")) + ANGLE_TOLERANCE
    radii = column_to_numpy(batch, "radius")
    for texts, pivots in tiles:
        for start, cosines in similarity_strips(space, texts, pivots):
            angles = _angles(cosines)
            row, column = np.nonzero(
                angles <= max_angles[start : start + len(angles), None] + radii[pivots]
            )
            yield start + row, pivots.start + column, angles[row, column]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
