"""Detect benchmark items in a corpus, including copies with different numbers, names and units.

Documents and items are normalized to templates, whose token windows are hash-joined. Aligned matches form a passage.
A passage is a leak if it covers most of the item, or enough of it verbatim, and fills the item's slots consistently:
equal values remain equal, and distinct names remain distinct. A sufficiently long contiguous verbatim match is a leak
regardless of its context.

Each item is matched under two tokenizations. The joined one merges consecutive names or numbers, so that "Mary Jones"
can replace "Tom". The unjoined one keeps tokens separate, because adjacency can be accidental, as in "Yesterday Mary".

Boilerplate (*stock* text), such as an instruction shared by many items, does not identify any of them. A leak must also
contain item-specific text, and a document is only paired with items whose specific text it shares. A Bloom filter of
the benchmark's windows is applied during the corpus scan, so only candidate matches are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.bloom import build_filter
from tieout.llm.diagonals import merge_diagonals
from tieout.llm.rows import doc_key, pack_rows, unpack_rows, text_or_empty
from tieout.llm.templates import (
    JOINERS,
    NAME,
    NUMBER,
    UNIT,
    build_template_windows,
    tokens_of,
)
from tieout.operators.frames import union_by_name
from tieout.operators.skew import find_skewed_keys, join_lookup
from tieout.scratch import materialize, inline_or_materialize

VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"
PAIR_KEY = ["doc_key", "item"]


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for leak detection.

    Attributes:
        window: Tokens per window. A shorter item forms a single window of its own length.
        min_tokens: Minimum number of tokens a leak must share with its item, capped at the item's length.
        min_coverage: Minimum fraction of the item that a passage with changed values must cover.
        min_consistency: Minimum consistency, defined as 1 - conflicting substitutions / distinct item slot values.
        stock_items: A window is boilerplate if it occurs in more items than this, deduplicated by template. A leak must
            match `window` non-boilerplate tokens, or all of them if there are fewer; if there are none, the whole item.
    """

    window: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    stock_items: int = 8

    def __post_init__(self) -> None:
        if min(self.window, self.min_tokens, self.stock_items) < 1:
            raise ValueError(f"counts must be positive, got {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per leaked passage in each distinct document. `benchmark` must have `item_id` and `text`.

    Output columns are doc_id, doc_key, item_id, `leak` (verbatim or reparameterised), first_token, last_token,
    n_tokens, coverage and consistency. Matching ignores case and punctuation. Items are deduplicated, and those
    with a null id are matched normally. Short items must match in full; items with no tokens never match.
    """
    index = _BenchmarkIndex(benchmark, config)
    passages = index.with_stock_places(_align_passages(_matches(docs, index)))
    min_size = _min_required_tokens(config)
    unchanged = F.col("unchanged_places")
    is_consistent = F.col("consistency") >= config.min_consistency
    is_variant = (
        (F.col("n_tokens") >= min_size)
        & (F.col("n_changed") > 0)
        & (F.col("coverage") >= config.min_coverage)
    )
    spans = F.zip_with(
        unchanged,
        F.slice(unchanged, min_size, F.size(unchanged)),
        lambda first, last: last - first + 1,
    )
    is_verbatim = F.array_contains(spans, min_size) | (
        is_consistent & (F.size(unchanged) >= min_size)
    )
    is_reparameterised = (
        is_variant & is_consistent & _is_distinctive(F.col("places"), config)
    )
    leak_type = F.when(is_reparameterised, REPARAMETERISED).when(
        is_verbatim & _is_distinctive(unchanged, config) & ~F.col("item.joined"),
        VERBATIM,
    )
    leaks = _deduplicate_leaks(
        passages.withColumn("leak", leak_type).filter("leak IS NOT NULL")
    )
    metric_columns = [
        "first_token",
        "last_token",
        "n_tokens",
        "coverage",
        "consistency",
    ]
    return leaks.select(
        "doc_key.doc_id", "doc_key", "item.item_id", "leak", *metric_columns
    )


def find_boilerplate_passages(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per boilerplate passage of at least `config.min_tokens` tokens in each distinct document.

    Output columns are doc_id, doc_key, first_token, last_token and `n_items`, the minimum item count over its windows.
    """
    index = _BenchmarkIndex(benchmark, config)
    matches = join_lookup(
        index.likely_windows(docs), index.stock.filter("NOT joined"), ["window"]
    )
    last_token = F.max(F.col("first_token") + F.size("values") - 1).alias("last_token")
    spans = matches.groupBy("doc_key", "first_token").agg(
        last_token, F.max("n_items").alias("n_items")
    )
    return (
        spans.withColumn(
            "run",
            F.expr(
                "first_token - row_number() OVER (PARTITION BY doc_key ORDER BY first_token)"
            ),
        )
        .groupBy("doc_key", "run")
        .agg(
            *map(
                F.expr,
                (
                    "min(first_token) first_token",
                    "max(last_token) last_token",
                    "min(n_items) n_items",
                ),
            )
        )
        .filter(F.col("last_token") - F.col("first_token") + 1 >= config.min_tokens)
        .select("doc_key.doc_id", "doc_key", "first_token", "last_token", "n_items")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per document: doc_id, contaminated, n_leaks, n_reparameterised, maximum coverage and `items`."""
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("doc_key")
    summary = leaks_by_doc.agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_leaks"),
        F.count_if(F.col("leak") == REPARAMETERISED).alias("n_reparameterised"),
        F.max("coverage").alias("coverage"),
        F.concat_ws(
            ",", F.sort_array(F.collect_set("item_id")).cast("array<string>")
        ).alias("items"),
    )
    flagged = docs.select(doc_key()).join(summary, "doc_key", "left")
    defaults = {
        "contaminated": False,
        "n_leaks": 0,
        "n_reparameterised": 0,
        "coverage": 0.0,
        "items": "",
    }
    return flagged.select("doc_key.doc_id", *defaults).fillna(defaults)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no leaks, unchanged. An empty benchmark removes nothing."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, config).select("doc_key").distinct()
    )
    return unpack_rows(
        pack_rows(docs, doc_key()).join(contaminated_keys, "doc_key", "anti")
    )


def window_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return matching windows per document-item pair. Complete for every pair with enough overlap to be a leak."""
    return _matches(docs, _BenchmarkIndex(benchmark, config))


class _BenchmarkIndex:
    """An index of benchmark windows and their `expected` values. Each tokenization is a separate `item`."""

    def __init__(self, benchmark: DataFrame, config: LeakConfig):
        tokenized = benchmark.select(
            "item_id", tokens_of(text_or_empty()).alias("tokens")
        )
        trimmed = F.transform("tokens", lambda token: F.rtrim(token, F.lit(JOINERS)))
        windows = build_template_windows(
            tokenized.withColumn("text_hash", F.xxhash64(trimmed)),
            range(1, config.window + 1),
        )
        full_width = windows.filter(
            F.size("values") == F.least("length", F.lit(config.window))
        )
        item = F.struct("item_id", "text_hash", "length", "joined").alias("item")
        groups = full_width.groupBy(
            "window",
            item,
            F.col("position").alias("place"),
            F.col("values").alias("expected"),
        )
        self._windows = materialize(groups.agg(F.max("kinds").alias("kinds")))
        self._config = config

    @cached_property
    def stock(self) -> DataFrame:
        """Each boilerplate `window` with its `joined` tokenization flag and the number of items that contain it."""
        frequent_windows = find_skewed_keys(
            self._windows, ["window"], self._config.stock_items
        )
        joined_windows = (
            self._windows.filter("item.joined")
            .select("item.text_hash", "window", "place")
            .distinct()
        )
        templates = joined_windows.groupBy("text_hash").agg(
            F.bit_xor(F.xxhash64("window", "place")).alias("template")
        )
        return inline_or_materialize(
            join_lookup(self._windows, frequent_windows, ["window"], "semi")
            .select("window", "item.text_hash", "item.joined")
            .join(templates, "text_hash")
            .groupBy("window", "joined")
            .agg(F.count_distinct("template").alias("n_items"))
            .filter(F.col("n_items") > self._config.stock_items)
        )

    def likely_windows(self, docs: DataFrame) -> DataFrame:
        """Return the distinct document windows that pass a Bloom filter built from the benchmark windows."""
        widths = [
            width
            for (width,) in self._windows.select(F.size("expected"))
            .distinct()
            .collect()
        ]
        tokenized = docs.select(doc_key(), tokens_of(text_or_empty()).alias("tokens"))
        candidates = build_template_windows(
            tokenized, widths, wanted=build_filter(self._windows, "window")
        )
        return materialize(candidates.drop("joined", "length", "kinds")).distinct()

    def equal_windows(self, docs: DataFrame) -> DataFrame:
        """Join documents to items on selective windows (every leak has one), then match each pair's other windows."""
        candidates = self.likely_windows(docs)
        if self.stock.isEmpty():
            return join_lookup(candidates, self._windows, ["window"])
        windows = materialize(
            self._counted.join(self._by_item.select("item", "bar"), "item")
        )
        selective, common = (
            windows.filter(f"n_items {op} bar").drop("n_items", "bar")
            for op in ("<=", ">")
        )
        matches = materialize(join_lookup(candidates, selective, ["window"]))
        remaining_windows = join_lookup(
            matches.select(*PAIR_KEY).distinct(), common, ["item"]
        )
        return union_by_name(
            matches, remaining_windows.join(candidates, ["doc_key", "window"])
        )

    def with_stock_places(self, passages: DataFrame) -> DataFrame:
        """Add `stock_places`, the item's token positions that fall within a boilerplate window."""
        if self.stock.isEmpty():
            return passages.withColumn("stock_places", F.array().cast("array<long>"))
        return join_lookup(materialize(passages), self._by_item.drop("bar"), ["item"])

    @cached_property
    def _counted(self) -> DataFrame:
        return join_lookup(
            self._windows, self.stock.drop("joined"), ["window"], "left"
        ).fillna({"n_items": 0})

    @cached_property
    def _by_item(self) -> DataFrame:
        """Each item's `stock_places` and selectivity threshold `bar`, the item count of its least shared token."""
        positions = F.expr(
            "explode(sequence(place, place + size(expected) - 1)) AS token"
        )
        tokens = (
            self._counted.select("item", "n_items", positions)
            .groupBy("item", "token")
            .agg(F.expr("max(n_items) n"))
        )
        aggregates = F.expr("min(n) AS bar"), F.expr(
            "collect_list(if(n > 0, token, NULL)) AS stock_places"
        )
        return materialize(tokens.groupBy("item").agg(*aggregates))


def _matches(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Return window matches, dropping a pair's joined tokenization as redundant if no match has a multi-token value."""
    has_multi_token = F.exists(
        F.concat("values", "expected"), lambda value: value.contains(" ")
    )
    is_needed = ~F.col("item.joined") | F.bool_or(has_multi_token).over(
        Window.partitionBy(*PAIR_KEY)
    )
    matches = index.equal_windows(docs).withColumn("needed", is_needed).filter("needed")
    groups = matches.groupBy(
        *PAIR_KEY, "position", "place", "first_token", "values", "expected"
    )
    return groups.agg(F.max("kinds").alias("kinds"))


def _deduplicate_leaks(leaks: DataFrame) -> DataFrame:
    """Keep the better match where leaks from an item's two tokenizations overlap, preferring unjoined on ties."""
    joined = F.col("item.joined")
    first = F.col("first_token")
    last = F.col("last_token")
    match_score = F.struct("coverage", "consistency", (~joined).alias("unjoined"))

    def is_better_match(other: Column) -> Column:
        overlaps = (other["first_token"] <= last) & (other["last_token"] >= first)
        return (
            overlaps
            & (other["fit"]["unjoined"] == joined)
            & (other["fit"] > F.col("fit"))
        )

    pair_window = Window.partitionBy("doc_key", "item.item_id", "item.text_hash")
    candidates = F.collect_list(F.struct(first, last, "fit")).over(pair_window)
    return (
        leaks.withColumn("fit", match_score)
        .withColumn("rivals", candidates)
        .filter(~F.exists("rivals", is_better_match))
    )


def _min_required_tokens(config: LeakConfig) -> Column:
    return F.least("item.length", F.lit(config.min_tokens))


def _is_distinctive(positions: Column, config: LeakConfig) -> Column:
    """Check that the positions cover enough non-boilerplate tokens, or the whole item if it is all boilerplate."""
    n_specific = F.col("item.length") - F.size("stock_places")
    meets_threshold = F.size(F.array_except(positions, "stock_places")) >= F.least(
        n_specific, F.lit(config.window)
    )
    return F.when(n_specific > 0, meets_threshold).otherwise(
        F.size(positions) == F.col("item.length")
    )


def _align_passages(matches: DataFrame) -> DataFrame:
    """Align item tokens with the document and compute alignment metrics for each passage.

    If an item has repeated text, a token can match on several diagonals; the one with the most matches is used.
    """
    with_diagonals = matches.withColumns(
        {
            "diagonal": F.expr("position - place"),
            "unchanged": F.expr("values = expected"),
        }
    )
    merged = merge_diagonals(with_diagonals, PAIR_KEY, drift=F.col("item.length") / 2)
    votes = F.count("*").over(Window.partitionBy(*PAIR_KEY, "diagonal"))
    tokens = merged.withColumn("votes", votes).select(
        "*", F.posexplode("kinds").alias("shift", "kind")
    )
    space_count_sql = (
        "if(item.joined, regexp_count(array_join(slice(values, 1, {}), ''), ' '), 0)"
    )
    token_match = F.expr(
        f"struct(votes, first_token + shift + {space_count_sql.format('shift')} AS at, "
        f"first_token + shift + {space_count_sql.format('shift + 1')} AS up_to, "
        "kind, expected[shift] AS expected, values[shift] AS found)"
    )
    aligned = (
        tokens.groupBy(*PAIR_KEY, "passage", F.expr("place + shift AS place"))
        .agg(
            F.max(token_match).alias("fill"), F.bool_or("unchanged").alias("unchanged")
        )
        .select(*PAIR_KEY, "passage", "place", "unchanged", "fill.*")
    )
    is_slot = F.col("kind").isin(NUMBER, NAME, UNIT)
    is_name = F.col("kind") == NAME
    split_values = _distinct_combinations(
        is_slot, "expected", "found"
    ) - _distinct_combinations(is_slot, "expected")
    merged_names = _distinct_combinations(
        is_name, "expected", "found"
    ) - _distinct_combinations(is_name, "found")
    conflict_rate = (split_values + merged_names) / F.greatest(
        _distinct_combinations(is_slot, "expected"), F.lit(1)
    )
    return aligned.groupBy(*PAIR_KEY, "passage").agg(
        F.min("at").alias("first_token"),
        F.max("up_to").alias("last_token"),
        F.count("*").alias("n_tokens"),
        F.collect_list("place").alias("places"),
        F.sort_array(F.collect_list(F.when(F.col("unchanged"), F.col("place")))).alias(
            "unchanged_places"
        ),
        F.count_if(F.col("expected") != F.col("found")).alias("n_changed"),
        (F.count("*") / F.col("item.length")).alias("coverage"),
        F.greatest(1 - conflict_rate, F.lit(0.0)).alias("consistency"),
    )


def _distinct_combinations(condition: Column, *columns: str) -> Column:
    """Count distinct `columns` tuples where `condition` holds. The collected set is bounded by the item's length."""
    return F.size(F.collect_set(F.when(condition, F.struct(*columns))))
