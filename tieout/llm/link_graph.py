"""Host trust and distrust scores from personalised PageRank on the link graph, using only Spark SQL functions.

Trust propagates from trusted hosts along outgoing links, since good sites rarely link to bad ones. Distrust propagates
from blocked hosts along reversed links: a site is penalised for linking to bad sites, but not for links from them.

Distrust is divided by a host's in-degree, so it is a weak signal for individual members of a large link farm. Exposure
propagates in the same direction without that division: a host takes the mean over its link targets, regardless of
their in-degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.salting import HOT_KEY_MIN_ROWS, SaltedRows
from tieout.operators.frames import union_by_name
from tieout.scratch import materialize, release

FLOWS = TRUST, DISTRUST, EXPOSURE = "trust", "distrust", "exposure"
NODE_KEY = ["flow", "host"]

# Number of propagation steps per job before the frontier is materialized.
STRIDE = 4


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    hub_links: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Compute `trust`, `distrust` and `exposure` for every `host` reachable from a seed.

    `links` has `host` and `target` columns; links are deduplicated, and self-links and nulls are dropped. `seeds` has
    `host` and `flow` (trust or distrust). Each seed starts with unit mass, so scores do not shrink as the graph grows.
    A host retains 1 - `damping` of its incoming mass and distributes the rest evenly; dangling nodes discard the rest.
    All flows share one join per step, and each runs until every score is within `tolerance` of convergence, regardless
    of the number of seeds. Hosts with more than `hub_links` links may be salted across several tasks.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            f"need 0 <= damping < 1 and tolerance > 0, got {damping} and {tolerance}"
        )
    seed_flows = F.when(
        F.col("flow") == DISTRUST, F.lit([DISTRUST, EXPOSURE])
    ).otherwise(F.array("flow"))
    seed_nodes = (
        seeds.select(F.explode(seed_flows).alias("flow"), "host").dropna().distinct()
    )
    transitions = _steps(links)
    frontiers = [materialize(seed_nodes.withColumn("moving", F.lit(1.0)))]
    with SaltedRows(transitions, NODE_KEY, hub_links).held_in_place() as edges:
        while active_flows := _get_unconverged_flows(frontiers[-1], damping, tolerance):
            frontier = frontiers[-1].filter(F.col("flow").isin(active_flows))
            for _ in range(STRIDE):
                frontier = _propagate_step(frontier, edges, damping)
            frontiers.append(materialize(frontier))
        # Propagation is linear, so the steps between materialized frontiers can be recovered from their sum.
        contributions = [materialize(_sum_by_node(union_by_name(*frontiers)))]
        for _ in range(STRIDE - 1):
            contributions.append(
                materialize(_propagate_step(contributions[-1], edges, damping))
            )
    release(transitions, *frontiers)
    total_mass = {
        flow: F.sum(F.when(F.col("flow") == flow, F.col("moving")).otherwise(0.0))
        for flow in FLOWS
    }
    scores = (
        F.round(total_mass[flow] * (1 - damping), 12).alias(flow) for flow in FLOWS
    )
    return union_by_name(*contributions).groupBy("host").agg(*scores)


def _get_unconverged_flows(
    frontier: DataFrame, damping: float, tolerance: float
) -> list[str]:
    """Return the flows that could still add more than `tolerance` to a score.

    The bounds hold because splitting residual mass never increases its sum, and averaging never increases its maximum.
    """
    bound = F.when(F.col("flow") == EXPOSURE, F.max("moving")).otherwise(
        F.sum("moving")
    )
    residuals = frontier.groupBy("flow").agg(bound)
    return [
        flow for flow, residual in residuals.collect() if residual * damping > tolerance
    ]


def _propagate_step(
    frontier: DataFrame, edges: SaltedRows, damping: float
) -> DataFrame:
    """Propagate the residual mass (`moving`) by one hop. Hosts not reached in this step are omitted."""
    contribution = F.col("moving") * F.col("share") * damping
    return _sum_by_node(
        edges.join(frontier).select(
            "flow", F.col("target").alias("host"), contribution.alias("moving")
        )
    )


def _sum_by_node(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*NODE_KEY).agg(F.sum("moving").alias("moving"))


def _steps(links: DataFrame) -> DataFrame:
    """Build edges with transition weights (`share`): forward for trust, reversed for distrust and exposure."""
    distinct_links = materialize(
        links.select("host", "target").filter("host != target").distinct()
    )
    trust_edges = distinct_links.withColumn("flow", F.lit(TRUST))
    distrust_edges = distinct_links.toDF("target", "host").withColumn(
        "flow", F.lit(DISTRUST)
    )
    edges = union_by_name(trust_edges, distrust_edges)
    weights = materialize(
        edges.groupBy(*NODE_KEY).agg((1 / F.count("*")).alias("share"))
    )
    weighted = materialize(SaltedRows(edges, NODE_KEY).join(weights))
    exposure_cols = [
        F.lit(EXPOSURE).alias("flow"),
        F.col("target").alias("host"),
        F.col("host").alias("target"),
        "share",
    ]
    transitions = materialize(
        union_by_name(
            weighted, weighted.filter(F.col("flow") == TRUST).select(*exposure_cols)
        )
    )
    release(distinct_links, weights, weighted)
    return transitions
