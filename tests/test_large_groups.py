"""Tests that operators that split large groups return the same results when every group exceeds the size threshold."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.compare import assert_same_rows
from tests.conditions import session_setting
from tests.made_up import make_reconciliation
from tieout.operators.accounting import find_balance_breaks
from tieout.operators.ambiguity import find_ambiguity_groups
from tieout.operators.components import connected_components
from tieout.operators.ordering import OrderedGroups, assign_sorted_ranges
from tieout.operators.seeding import split_by_amount
from tieout.operators.skew import join_lookup, salt_skewed_keys
from tieout.operators.sums import MAX_WINDOW_ROWS, find_sums
from tieout.operators.tiles import map_tiles, identity_mapping
from tieout.operators.wordings import cluster_spellings
from tieout.sources.tables import read_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS key", "xxhash64(id) AS place", "id AS value"
    )


def test_running_aggregates_match_window_functions_across_chunks(skewed):
    sparse_value = F.when(F.col("value") % 90 == 0, F.col("value"))
    groups = OrderedGroups(skewed, ["key"], ["place"], stretch_rows=20)
    window = Window.partitionBy("key").orderBy("place")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.last(sparse_value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_same_rows(
        groups.numbered("n")
        .running_sum("sum", F.col("value"))
        .previous("last", sparse_value)
        .rows,
        expected,
    )


def test_sorted_ranges_are_bounded_and_ordered(skewed):
    block_ids = [
        row.block
        for row in sorted(
            assign_sorted_ranges(skewed, ["key", "place"], 16, "block").collect()
        )
    ]
    assert len(block_ids) == 900 and block_ids == sorted(block_ids)
    assert max(map(block_ids.count, block_ids)) == 16


def test_only_hot_keys_are_salted(skewed):
    salted, replicated = salt_skewed_keys(
        skewed, [skewed.select("key").distinct()], ["key"], "place", 30, "salt"
    )
    assert salted.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 50
    assert salted.filter("key >= 0 AND salt <> 0").isEmpty()
    assert_same_rows(replicated, salted.select("key", "salt").distinct())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_join_distributes_hot_keys(spark, how):
    df = spark.range(150_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 100_000, 7).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )

    def compute_checksum(joined):
        return joined.agg(F.count("*"), F.bit_xor(F.xxhash64(*joined.columns))).first()

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined = join_lookup(df, lookup_df, ["key"], how)
        assert compute_checksum(joined) == compute_checksum(
            df.join(lookup_df, "key", how)
        )
        with session_setting(spark, "spark.sql.adaptive.enabled", False):
            partition_counts = joined.groupBy(F.spark_partition_id(), "key").agg(
                F.count_distinct("id").alias("rows")
            )
            assert partition_counts.agg(F.max("rows")).first()[0] < 35_000


def test_hot_and_null_amounts_are_distributed_and_excluded_from_seeds(spark):
    df = spark.range(150_000).selectExpr(
        "1 AS account_id",
        "if(id % 2 = 0, 'bank', 'register') AS side",
        "id div 2 AS row_id",
        "DATE '2025-01-01' AS txn_date",
        "CAST(CASE id div 2 % 3 WHEN 0 THEN -15 WHEN 1 THEN id div 2 END AS decimal(18,2)) AS amount",
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        split = split_by_amount(df, ["account_id"])
    assert_same_rows(
        split.seeds.select("line_id", "entry_id"), [(n, n) for n in range(1, 75_000, 3)]
    )
    assert split.residual.columns == df.columns
    assert_same_rows(
        split.residual.groupBy("amount").count(),
        [(None, 50_000), (Decimal("-15.00"), 50_000)],
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        partition_counts = split.residual.groupBy(F.spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 20_000


def test_tiles_remain_intact_across_arrow_batches(spark, skewed):
    def count_tile_rows(_, tiles):
        for even, odd in tiles:
            yield [even.start], [even.stop - even.start], [odd.stop - odd.start]

    inputs = [skewed.filter(f"value % 2 = {parity}") for parity in (0, 1)]
    actual = map_tiles(
        inputs,
        ["key"],
        count_tile_rows,
        copied=[identity_mapping("key")],
        computed="even bigint, odd bigint",
    )
    expected = skewed.groupBy("key").agg(
        *(F.count_if(F.col("value") % 2 == parity) for parity in (0, 1))
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_same_rows(actual, expected)


@pytest.mark.concurrent
def test_balance_breaks_are_unchanged_by_chunking(spark, odd_dir):
    bank = read_table(spark, odd_dir, "bank_statements")
    accounts = read_table(spark, odd_dir, "accounts")
    bank = bank.withColumn(
        "balance", F.when(F.xxhash64("line_id") % 4 == 0, F.col("balance"))
    )
    assert_same_rows(
        find_balance_breaks(bank, accounts, stretch_rows=3),
        find_balance_breaks(bank, accounts),
    )


@pytest.mark.concurrent
def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1000 + spoke) for spoke in range(1, 100)),
        (-1, -2),
    ]
    graph = spark.createDataFrame(
        [(0, *edge) for edge in edges], "graph int, a bigint, b bigint"
    )
    components = group_by_key(
        connected_components(graph, ["graph"], task_links=30).collect(),
        lambda row: row.component,
    )
    actual = sorted(sorted(row.node for row in rows) for rows in components.values())
    assert actual == [[-2, -1], list(range(200)), list(range(1000, 1100))]


@pytest.mark.concurrent
def test_ambiguity_groups_are_unchanged_by_graph_contraction(odd_run):
    df, scope = odd_run.residual, odd_run.scope
    assert_same_rows(
        find_ambiguity_groups(df, scope, task_links=20),
        find_ambiguity_groups(df, scope),
    )


@pytest.mark.concurrent
def test_clusters_long_spellings_without_truncation(spark):
    base_text = "".join(random.Random(0).choices("abcdefgh", k=50_000))
    texts = [
        base_text,
        base_text.upper(),
        base_text[:40_000] + base_text[40_001:],
        base_text[:-2] + "zz",
    ]
    clusters = cluster_spellings(
        spark.createDataFrame([(text,) for text in texts], "description string")
    )
    expected = [
        (base_text, 2, base_text, 2, 3),
        (texts[2], 1, base_text, 2, 3),
        (texts[3], 1, texts[3], 1, 1),
    ]
    assert_same_rows(clusters, expected)


@pytest.mark.parametrize("window_rows", [MAX_WINDOW_ROWS, 12])
@pytest.mark.concurrent
def test_subset_sums_match_brute_force_in_dense_window(spark, window_rows):
    rng = random.Random(0)
    register = [("R", rng.randrange(8), "", rng.randrange(-3, 60)) for _ in range(70)]
    bank = [("B", rng.randrange(4, 9), "", rng.randrange(1, 190)) for _ in range(120)]
    expected = []
    for line_id, (_, cleared_day, _, total) in enumerate(bank, 1):
        amounts = {
            n: row[3]
            for n, row in enumerate(register, 1)
            if row[3] > 0 and 0 <= cleared_day - row[1] <= 5
        }
        solutions = (
            ids
            for size in (2, 3)
            for ids in combinations(amounts, size)
            if sum(map(amounts.get, ids)) == total
        )
        if total not in [row[3] for row in register] and (ids := next(solutions, None)):
            expected.append((1, line_id, len(ids), list(ids)))
    df = make_reconciliation(spark, bank, register).ledgers.stacked()
    assert_same_rows(find_sums(df, ["account_id"], window_rows=window_rows), expected)


@pytest.mark.concurrent
def test_subset_sums_handle_thousands_of_unsolvable_totals_in_one_window(spark):
    # Entries are multiples of 4, so only the last total (the sum of the three largest entries) has a solution.
    register = [("R", 0, "", 4 * i) for i in range(1, 3001)]
    bank = [
        ("B", 0, "", total)
        for total in (*range(12_001, 18_000, 2), 4 * (2998 + 2999 + 3000))
    ]
    df = make_reconciliation(spark, bank, register).ledgers.stacked()
    assert_same_rows(
        find_sums(df, ["account_id"]), [(1, len(bank), 3, [2998, 2999, 3000])]
    )
