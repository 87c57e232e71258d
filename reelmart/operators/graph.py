"""Graph algorithms implemented as iterative joins. Each iteration is materialized to truncate plans and lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, zeroifnull

from reelmart.operators.joins import CachedSkewedTable, skew_join
from reelmart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in the two-column `edges`; `root` is its component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path of length n converges in about log2(n) iterations.
    """
    oriented = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = materialize(oriented.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.selectExpr("high AS node", "true AS is_high").union(
        edges.selectExpr("low", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over `edges` (`source`, `target`, `weight`) and return (`node`, `score`).

    Scores start uniform. A node's score is its incoming contributions plus a base score common to all nodes.
    Scores sum to 1, so the base, which includes the mass of dangling nodes, is derived from the total contributions.
    """
    num_nodes = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    normalized_edges = skew_join(edges, out_weights, "source").selectExpr(
        "source AS node", "target", "weight / out_weight AS share"
    )
    # Co-locate edges by target so that most of each sum is aggregated map-side, before the shuffle.
    edges_by_target = materialize(normalized_edges.hint("rebalance", "target"))

    incoming = nodes.limit(0).withColumn("received", lit(0.0))
    base_score = 1 / num_nodes
    with CachedSkewedTable(edges_by_target, "node") as out_edges:
        for _ in range(iterations):
            contribution = (
                damping * col("share") * (base_score + zeroifnull("received"))
            )
            target_totals = (
                out_edges.join(incoming, "left")
                .groupBy("target")
                .agg(F.sum(contribution))
            )
            incoming = materialize(target_totals.toDF("node", "received"))
            base_score = (
                1 - incoming.agg(zeroifnull(F.sum("received"))).first()[0]
            ) / num_nodes
    return nodes.join(incoming, "node", "left").select(
        "node", (base_score + zeroifnull("received")).alias("score")
    )
