"""Searching dense accounts by amount band gives the same results as scoring all pairs. All data is synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.brute_force import BruteForce, group_by_key, top_pairs
from tests.compare import assert_same_rows
from tests.conditions import count_spark_jobs
from tieout import MatchConfig, TileSizes, Weights
from tieout.operators.amount_bands import BAND, AmountBands
from tieout.operators.block_search import NO_FLOOR, BlockSearch, TopKSpec
from tieout.operators.ledgers import BANK, REGISTER, ROW_ID
from tieout.operators.search import PartnerSearch
from tieout.plans import inputs
from tieout.scratch import materialize

RANKED_COLUMNS = (
    "account_id",
    "line_id",
    "entry_id",
    "confidence_score",
    "candidate_rank",
)
CONFIG = MatchConfig(tiles=TileSizes(candidates=150, block=8, unpruned_blocks=0))


@pytest.fixture(scope="session")
def dense_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write ledgers with tied, duplicate, widely spaced and null amounts.

    Account 1 has eight distinct (description, date) combinations per side. Account 2 has many.
    """
    rng = random.Random(0)

    def generate_ledger(id_col: str, texts: list[str | None]) -> made_up.Rows:
        rows = []
        for account_id, num_rows, days in ((1, 420, (0, 1)), (2, 170, range(60))):
            for _ in range(num_rows):
                text = rng.choices(texts, (60, 30, 9, 1))[0]
                amount = rng.choice(
                    [rng.randrange(-40, 160) / 2] * 8 + [rng.randrange(9) * 500, None]
                )
                fields = {
                    "description": text,
                    "amount": None if amount is None else Decimal(amount),
                }
                rows.append(
                    {
                        **fields,
                        "account_id": account_id,
                        "txn_date": made_up.day(rng.choice(days)),
                    }
                )
        return [
            {**row, id_col: row_id}
            for row, row_id in zip(rows, rng.sample(range(-999, 999), len(rows)))
        ]

    tables = {
        "bank_statements": generate_ledger(
            "line_id", ["FUEL PUMP", "MARKET", "down", None]
        ),
        "check_register": generate_ledger("entry_id", ["Petrol", "PUMP", "Food", "up"]),
        "word_vectors": made_up.generate_edge_case_tables(seed=1)["word_vectors"],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("dense"), tables)


@pytest.fixture(scope="session")
def dense_run(spark, dense_dir):
    return inputs.reconciliation(spark, dense_dir)


@pytest.mark.parametrize(
    ("seeker", "keep", "floor"), [(BANK, 1, 0.5), (REGISTER, 2, NO_FLOOR)]
)
def test_banded_search_matches_brute_force(dense_dir, dense_run, seeker, keep, floor):
    weightings = Weights(), Weights(-0.2, 0.1, 3.0), Weights(0.6, 0.3, 0.0)
    banded_df = AmountBands(dense_run.residual, CONFIG, seeker).cut(
        TopKSpec(weightings, keep, floor)
    )
    band_counts = dict(
        banded_df.groupBy("account_id").agg(F.count_distinct(BAND)).collect()
    )
    assert band_counts[1] > 4 and band_counts[2] == 1
    search = PartnerSearch(dense_run.residual, dense_run.model, CONFIG, seeker)
    actual_df = search.best(dense_run.lags, keep, floor, weightings)
    pairs = BruteForce(dense_dir).residual_pairs
    expected = (
        top_pairs(pairs, keep, floor, weights, ROW_ID[seeker]) for weights in weightings
    )
    assert_same_rows(
        actual_df.select(*RANKED_COLUMNS, "weighting"),
        [(*row, i) for i, rows in enumerate(expected) for row in rows],
    )


@pytest.mark.concurrent
def test_banded_search_returns_earliest_entry_per_score_within_margin(spark):
    # Each cent of difference lowers the score by 0.02, capped at five cents. The margin therefore equals two cents
    # and often includes all entries beyond the cap.
    rng = random.Random(0)
    config = replace(CONFIG, amount_scale=0.05)
    entries = list(enumerate(rng.choices(range(1500), k=220) * 2 + [None]))
    lines = list(enumerate([*range(1500), None]))
    expected = []
    for line_id, cents in lines:
        by_gap = group_by_key(
            entries,
            lambda entry: (
                5 if None in (cents, entry[1]) else min(abs(cents - entry[1]), 5)
            ),
        )
        gaps_in_margin = [gap for gap in by_gap if gap <= min(by_gap) + 2]
        expected += [
            (line_id, by_gap[gap][0][0], 0.7 - 0.02 * gap) for gap in gaps_in_margin
        ]

    rows = [(BANK, *line) for line in lines] + [(REGISTER, *entry) for entry in entries]
    constant_cols = (
        "1 AS account_id",
        "DATE '2025-01-01' AS txn_date",
        "'east' AS description",
    )
    df = spark.createDataFrame(rows, "side string, row_id long, cents int")
    df = materialize(
        df.selectExpr(
            *constant_cols,
            "side",
            "row_id",
            "CAST(cents / 100 AS decimal(18,2)) AS amount",
        )
    )
    banded_df = AmountBands(df, config, BANK).cut(
        TopKSpec((config.weights,), 1, 0.5, margin=0.04)
    )
    assert (
        banded_df.filter(f"side = '{REGISTER}'")
        .groupBy(BAND)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 54
    )
    lags_df = spark.sql("SELECT 1 AS account_id, 9 AS lag_days, 1D AS p_date")
    actual_df = PartnerSearch(df, made_up.make_2d_word_model(spark), config).contenders(
        lags_df, 0.04
    )
    assert_same_rows(
        actual_df.select("line_id", "entry_id", "confidence_score"), expected
    )


@pytest.mark.parametrize(
    "goal",
    [
        TopKSpec((Weights(0.6, 0.3, -0.1),), 1, 0.5),
        TopKSpec((Weights(0.6, 0.3, 1e-7),), 1, 0.5),
        TopKSpec((Weights(),), 1, 0.5, priced=True),
    ],
)
def test_banding_is_skipped_when_more_distant_amount_could_rank_higher(dense_run, goal):
    assert AmountBands(dense_run.residual, CONFIG, BANK).cut(goal) is None


def test_comparisons_scale_near_linearly_with_fixed_dates_and_text_features(
    spark, monkeypatch
):
    pair_counts, original_best = [], BlockSearch.best

    def spy_best(search, queries_df, candidates_df, lags_df, keys, *args):
        sizes_df = (
            queries_df.groupBy(*keys)
            .count()
            .join(candidates_df.groupBy(*keys).agg(F.count("*").alias("held")), keys)
        )
        pair_counts.append(sizes_df.agg(F.expr("nvl(sum(count * held), 0)")).first()[0])
        return original_best(search, queries_df, candidates_df, lags_df, keys, *args)

    def count_comparisons(rows_per_side: int) -> int:
        df = spark.range(2 * rows_per_side).selectExpr(
            "1 AS account_id",
            "if(id % 2 = 0, 'bank', 'register') AS side",
            "id AS row_id",
            "date_add(DATE '2025-01-01', pmod(hash(id, 1), 5)) AS txn_date",
            "elt(1 + pmod(hash(id, 2), 3), 'east', 'north', 'slope') || ' #' || id AS description",
            "CAST(pmod(hash(id, 3), 500000) / 100 AS decimal(18,2)) AS amount",
        )
        pair_counts.clear()
        search = PartnerSearch(
            df,
            made_up.make_2d_word_model(spark),
            MatchConfig(tiles=TileSizes(unpruned_blocks=0)),
        )
        assert (
            search.matches(
                spark.sql("SELECT 1 AS account_id, 0 AS lag_days, 1D AS p_date")
            ).count()
            == rows_per_side
        )
        return sum(pair_counts)

    monkeypatch.setattr(BlockSearch, "best", spy_best)
    assert count_comparisons(40_000) < 4.5 * count_comparisons(10_000)


def test_large_account_search_uses_few_jobs_and_matches_pruned_search(spark):
    df = spark.range(120_000).selectExpr(
        "1 AS account_id",
        "if(id % 2 = 0, 'bank', 'register') AS side",
        "id AS row_id",
        "date_add(DATE '2025-01-01', pmod(hash(id, 1), 30)) AS txn_date",
        "elt(1 + pmod(hash(id, 2), 3), 'east', 'north', 'slope') AS description",
        "CAST(pmod(hash(id, 3), 5000) * pmod(hash(id, 4), 5) AS decimal(18,2)) AS amount",
    )
    lags_df = spark.sql("SELECT 1 AS account_id, 1 AS lag_days, 1D AS p_date")
    results = []

    def run_search(tiles: TileSizes) -> None:
        model = made_up.make_2d_word_model(spark)
        results.append(
            materialize(
                PartnerSearch(df, model, MatchConfig(tiles=tiles)).matches(lags_df)
            )
        )

    assert count_spark_jobs(spark, lambda: run_search(TileSizes())) < 40
    run_search(TileSizes(unpruned_blocks=0))
    assert (
        results[0].count() == results[1].count() == 60_000
        and results[0].exceptAll(results[1]).isEmpty()
    )
