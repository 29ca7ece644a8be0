"""Resample sources to target weights using pivotal dependent rounding.

A document's expected number of copies is its source's target divided by its source's size. The integer part is
guaranteed. Fractional parts are rounded in pairs: size-weighted probability mass moves randomly between two documents
until one reaches 0 or 1, and the other is paired with another unrounded document, continuing up a reduction tree.
Copy counts are unbiased, and a source misses its target by less than the size of its last unrounded document.

Naive pairing tends to leave the longest document for last. Each node therefore pairs documents of similar size, longest
first, and rounds the remainder of each size bucket against shorter documents, leaving a short one last where possible.

Sizes are word counts. Documents without words are never sampled, and a null source is treated as a regular source.
The tree and its random numbers are derived from row hashes, so the mix does not depend on partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.rows import DOC_KEY_TYPE, doc_key, pack_rows, unpack_rows, text_or_empty
from tieout.llm.words import word_count
from tieout.operators.frames import union_by_name
from tieout.operators.ordering import OrderedGroups
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize
from tieout.session import get_parallelism

# Rows are replicated in blocks of this size, so the copies of one row can be spread across tasks.
BLOCK_COPIES = 10_000

# Probabilities this close to 0 or 1 are treated as rounded; the difference is floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling settings for source mixing.

    Attributes:
        share: Size of the mix as a multiple of the corpus size.
        max_copies: Maximum copies per document. Also caps each target at this multiple of its source's size.
        seed: Random seed for sampling.
        fan_in: Approximate number of documents per tree node, including those carried up from child nodes.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                f"need share >= 0, max_copies >= 1 and fan_in >= 2, got {self}"
            )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, with sources sorted by code point, nulls last."""
    sources = materialize(docs.select(F.col("source").cast("string")).distinct())
    sortable = sources.withColumns(
        {"corpus": F.lit("all"), "unnamed": F.col("source").isNull()}
    )
    numbered = (
        OrderedGroups(sortable, ["corpus"], ["unnamed", "source"])
        .numbered("number")
        .rows
    )
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document with doc_id, source, size, source_size, the source's target and sampled `copies`.

    `weights` has `source` and `weight` columns; sources without a positive weight are excluded from the mix. Duplicate
    rows count as separate documents, and their copies are distributed among them as evenly as possible.
    """
    allocations = _allocate_copies(docs, weights, config)
    rows = _replicate_rows(
        allocations, "repeats", most=_collect_max(allocations, "repeats")
    )
    copies = F.expr("(copies + repeat) div repeats").alias("copies")
    return rows.select(
        "identity.doc_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies,
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`. Copies keep the original document id."""
    sampled = (
        _allocate_copies(docs, weights, config)
        .filter("copies > 0")
        .select("identity", "copies")
    )
    deduped = (
        pack_rows(docs, _row_key(docs))
        .groupBy("identity")
        .agg(F.first("row").alias("row"))
    )
    return unpack_rows(
        _replicate_rows(
            deduped.join(sampled, "identity"),
            "copies",
            most=_collect_max(sampled, "copies"),
        )
    )


def round_in_pairs(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round all but one of `chances` to 0 or 1, preserving each expected value and the sum weighted by `sizes`."""
    mass = chances * sizes
    pending = np.arange(len(chances))
    while num_pairs := len(pending) // 2:
        left = pending[:num_pairs]
        right = pending[num_pairs : 2 * num_pairs]
        pair_mass = mass[left] + mass[right]
        min_mass = np.maximum(pair_mass - sizes[right], 0)
        max_mass = np.minimum(pair_mass, sizes[left])
        left_receives = (
            random.random(num_pairs) * (max_mass - min_mass) < mass[left] - min_mass
        )
        receiver = np.where(left_receives, left, right)
        donor = np.where(left_receives, right, left)
        mass[receiver] = np.minimum(pair_mass, sizes[receiver])
        mass[donor] = pair_mass - mass[receiver]
        pending = np.concatenate(
            [
                np.where(pair_mass >= sizes[receiver], donor, receiver),
                pending[2 * num_pairs :],
            ]
        )
    return np.minimum(mass / sizes, 1)


def round_by_size(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Apply `round_in_pairs` per power-of-two size bucket, largest first, so the unrounded document is short."""
    chances = _snap_probabilities(chances)
    buckets = np.log2(sizes).astype(int)
    pending = np.array([], np.intp)
    for bucket in np.unique(buckets)[::-1]:
        indices = np.append(
            np.flatnonzero((buckets == bucket) & _is_fractional(chances)), pending
        )
        chances[indices] = _snap_probabilities(
            round_in_pairs(chances[indices], sizes[indices], random)
        )
        while (
            len(pending := indices[_is_fractional(chances[indices])])
            and _is_fractional(chances[buckets < bucket]).any()
        ):
            candidates = np.append(
                pending, np.flatnonzero((buckets < bucket) & _is_fractional(chances))
            )
            chances[candidates] = _snap_probabilities(
                _transfer_probability(chances[candidates], sizes[candidates], random)
            )
    return chances


def _transfer_probability(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Move mass between the first document and the rest, in a random direction, until a probability reaches 0 or 1."""
    slopes = -chances * (1 - chances)
    slopes[0] = -(slopes[1:] @ sizes[1:]) / sizes[0]
    step_up, step_down = (
        (np.where(sign * slopes > 0, 1 - chances, chances) / np.abs(slopes)).min()
        for sign in (1, -1)
    )
    return chances + slopes * (
        step_up if random.random() * (step_up + step_down) < step_down else -step_down
    )


def _is_fractional(chances: np.ndarray) -> np.ndarray:
    return (chances > _ROUNDING_TOLERANCE) & (chances < 1 - _ROUNDING_TOLERANCE)


def _snap_probabilities(chances: np.ndarray) -> np.ndarray:
    return np.where(_is_fractional(chances), chances, chances > 0.5)


def _row_key(docs: DataFrame) -> Column:
    """Build a deduplication key shared only by identical rows."""
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    key = F.struct(doc_key(), F.xxhash64(docs["text"].isNull(), metadata_json))
    return key.cast(f"struct<doc_key {DOC_KEY_TYPE}, others long>").alias("identity")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so that null sources compare equal in joins."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _collect_max(rows: DataFrame, count_col: str) -> int:
    return rows.agg(F.max(count_col)).first()[0] or 0


def _replicate_rows(rows: DataFrame, count_col: str, most: int) -> DataFrame:
    """Replicate each row by its `count_col` value (1 to `most`), adding a zero-based copy index in `repeat`."""
    blocks = rows.withColumn(
        "block", F.expr(f"explode(sequence(0, {count_col} - 1, {BLOCK_COPIES}))")
    )
    if most > BLOCK_COPIES:
        blocks = blocks.repartition(
            get_parallelism(rows.sparkSession), "identity", "block"
        )
    return blocks.withColumn(
        "repeat",
        F.expr(
            f"explode(sequence(block, least(block + {BLOCK_COPIES}, {count_col}) - 1))"
        ),
    )


def _allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each distinct row with its occurrence count (`repeats`), source statistics and total allocated `copies`."""
    doc_sizes = docs.select(
        _row_key(docs),
        _null_safe_source_key(),
        word_count(text_or_empty()).alias("size"),
    )
    deduped = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    sampling_rate = F.least(
        F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(config.max_copies)
    )
    sources = _with_targets(deduped, weights, config).withColumn("rate", sampling_rate)
    deduped = deduped.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "identity.doc_key")
    )
    expected = F.when(F.col("size") > 0, F.col("rate") * F.col("repeats")).otherwise(
        0.0
    )
    initial_cols = {
        "copies": F.floor(expected),
        "chance": expected - F.floor(expected),
        "node": F.pmod("draw", "width"),
    }
    leaves = join_lookup(deduped, sources, ["origin"]).withColumns(initial_cols)
    rounded = _reduce(
        leaves.filter("chance > 0"), _collect_max(sources, "width"), config.fan_in
    )
    return union_by_name(leaves.filter("chance = 0"), rounded).withColumn(
        "copies", F.col("copies") + F.col("chance").cast("long")
    )


def _with_targets(
    deduped: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, distinct row count (`width`) and target size.

    Sources that reach their cap stay at it, and the remaining budget is redistributed among the others.
    """
    totals = deduped.groupBy("origin").agg(
        F.expr("sum(size * repeats) AS source_size"), F.count("*").alias("width")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = next_scale


def _reduce(rows: DataFrame, width: int, fan_in: int) -> DataFrame:
    """Round every `chance` to 0 or 1 with a tree reduction.

    Each level merges `fan_in` nodes into one and carries at most one unrounded row per node to the next level.
    """
    merged = rows.withColumns(
        {
            "node": F.expr(f"node div {fan_in}"),
            "width": F.expr(f"(width - 1) div {fan_in} + 1"),
        }
    )
    level = materialize(
        merged.groupBy("origin", "node").applyInArrow(_round_node, merged.schema)
    )
    if width <= fan_in:
        return level
    is_rounded = F.col("chance").isin(0.0, 1.0)
    return union_by_name(
        level.filter(is_rounded),
        _reduce(level.filter(~is_rounded), -(-width // fan_in), fan_in),
    )


def _round_node(rows: pa.Table) -> pa.Table:
    """Round one node's probabilities. At a source's root, a Bernoulli draw rounds the last fractional value."""
    rows = _sort_by_draw(rows)
    width = rows["width"][0].as_py()
    random = np.random.default_rng([rows["draw"][0].as_py() % 2**64, width])
    chances = round_by_size(rows["chance"].to_numpy(), rows["size"].to_numpy(), random)
    if width == 1:
        chances = (random.random() < chances).astype(float)
    return _replace_column(rows, "chance", chances)


def _sort_by_draw(rows: pa.Table) -> pa.Table:
    metadata_hashes = rows["identity"].combine_chunks().field("others").to_numpy()
    return rows.take(np.lexsort([metadata_hashes, rows["draw"].to_numpy()]))


def _replace_column(rows: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return rows.set_column(
        rows.schema.get_field_index(name), rows.field(name), pa.array(values)
    )
