"""Group rows with ambiguous matches into cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.dates import CLEARING_DAYS, to_epoch_days
from tieout.functions.money import TOLERANCE_CENTS, cents
from tieout.operators.components import MAX_LINKS_PER_TASK, connected_components
from tieout.operators.ledgers import BANK, REGISTER, on_side
from tieout.operators.skew import join_lookup
from tieout.scratch import materialize


def find_ambiguity_groups(
    rows: DataFrame,
    scope: Sequence[str],
    tolerance_cents: int = TOLERANCE_CENTS,
    max_lag_days: int = CLEARING_DAYS,
    task_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Group unioned ledger rows into connected components, each identified by its minimum `line_id`.

    A bank row links to register rows dated at most `max_lag_days` before it and within `tolerance_cents`. Rows with
    the same side, amount and day collapse into one node, which bounds the degree of each node.
    """
    node_keys = [*scope, "side", "cents", "day"]
    keyed_df = rows.withColumns(
        {"cents": cents(F.col("amount")), "day": to_epoch_days(F.col("txn_date"))}
    )
    keyed_df = keyed_df.dropna(subset=["cents", "day"])
    nodes = keyed_df.groupBy(*node_keys).agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_id")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    components = connected_components(
        _find_candidate_links(nodes, scope, tolerance_cents, max_lag_days),
        scope,
        task_links,
    )
    labeled_nodes = materialize(nodes.join(components, "node"))
    groups = labeled_nodes.groupBy("component").agg(
        F.min(F.when(on_side(BANK), F.col("first_id"))).alias("group_id"),
        *(
            F.sum(F.when(on_side(side), F.col("rows"))).alias(f"{side}_rows")
            for side in (BANK, REGISTER)
        ),
    )
    grouped_df = join_lookup(
        keyed_df, join_lookup(labeled_nodes, groups, ["component"]), node_keys
    )
    return grouped_df.select(
        "side", "row_id", *scope, "group_id", "bank_rows", "register_rows"
    )


def _find_candidate_links(
    nodes: DataFrame, scope: Sequence[str], tolerance_cents: int, max_lag_days: int
) -> DataFrame:
    """Range-join bank and register nodes on an amount-by-day grid. Each bank node probes at most four cells."""
    amount_bin_size = 2 * tolerance_cents + 1
    day_bin_size = max_lag_days + 1
    register_nodes = nodes.filter(on_side(REGISTER)).selectExpr(
        *scope,
        "node AS b",
        "cents AS written_cents",
        "day AS written_day",
        f"cents div {amount_bin_size} AS x",
        f"day div {day_bin_size} AS y",
    )
    return (
        nodes.filter(on_side(BANK))
        .withColumn(
            "x",
            _explode_grid_cells(
                f"cents - {tolerance_cents}",
                f"cents + {tolerance_cents}",
                amount_bin_size,
            ),
        )
        .withColumn(
            "y", _explode_grid_cells(f"day - {max_lag_days}", "day", day_bin_size)
        )
        .join(register_nodes, [*scope, "x", "y"])
        .filter(
            f"abs(cents - written_cents) <= {tolerance_cents} AND day - written_day BETWEEN 0 AND {max_lag_days}"
        )
        .select(*scope, F.col("node").alias("a"), "b")
    )


def _explode_grid_cells(low: str, high: str, bin_size: int) -> Column:
    return F.expr(f"explode(sequence(({low}) div {bin_size}, ({high}) div {bin_size}))")
