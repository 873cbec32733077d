"""Resolves chains and connected components of any size in a logarithmic number of joins.

Each iteration is materialised to shared storage, which truncates the lineage and limits recomputation
after an executor failure to one iteration.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.operators.skew import join_skewed_aggregate
from figuremill.sources.scratch import materialise


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, at most one per node, to their terminal nodes using pointer jumping.

    A node is terminal if it has no outgoing edge or has a self-loop. Returns ``node``, ``end`` and
    ``n_hops``; the last two are null if the path leads into a cycle. Each iteration doubles the distance
    covered and resolves at least one path while any remain resolvable. If an iteration resolves none,
    all remaining paths lead into cycles.
    """
    non_loop_edges = edges.filter("node != target")
    non_terminal_nodes = non_loop_edges.select(
        F.col("node").alias("target"), F.lit(True).alias("goes_on")
    )
    paths = materialise(
        edges.join(non_terminal_nodes, "target", "left").select(
            "node",
            "target",
            F.expr("bigint(node != target)").alias("n_hops"),
            F.isnull("goes_on").alias("done"),
        )
    )
    resolved = [paths.filter("done")]
    while paths.agg(F.bool_or("done") & ~F.bool_and("done")).first()[0]:
        unresolved = paths.filter("NOT done")
        next_hops = functools.reduce(DataFrame.union, resolved, unresolved).select(
            F.col("node").alias("target"),
            F.struct("target", "n_hops", "done").alias("onward"),
        )
        paths = materialise(
            unresolved.join(next_hops, "target").select(
                "node",
                "onward.target",
                (F.col("n_hops") + F.col("onward.n_hops")).alias("n_hops"),
                "onward.done",
            )
        )
        resolved.append(paths.filter("done"))
    is_resolved = F.col("done")
    return functools.reduce(
        DataFrame.union, resolved, paths.filter(~is_resolved)
    ).select(
        "node",
        F.when(is_resolved, F.col("target")).alias("end"),
        F.when(is_resolved, F.col("n_hops")).alias("n_hops"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min(edges["low"]).alias("least")
    )
    return join_skewed_aggregate(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_skewed_aggregate(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("side") == "high") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``a``-``b`` edges to ``least``, the minimum node in its component.

    The minimum node itself has no output row. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never exceeds that of the input,
    and no task needs to hold a whole component.
    """
    oriented_edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialise(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")
