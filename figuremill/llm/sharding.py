"""Assign documents to evenly sized shards, co-locating linked documents by balanced label propagation.

Based on Ugander and Backstrom (2013): in each iteration, every linked document targets the shard that holds
most of its neighbours, and moves are accepted in priority order, subject to shard capacity. Unlinked documents
skip propagation and are used to balance the shards at the end. Only built-in functions are used.
"""

import itertools

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from figuremill.llm.frames import with_hash_ordered_cumsum
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.sources.scratch import materialise

# Moves with similar gain and the same target shard are accepted in about this many equally sized buckets.
_N_PRIORITY_BUCKETS = 512


def build_group_edges(items: DataFrame, group_col: str) -> DataFrame:
    """Build edges ``a``-``b`` from each document to the lowest ``doc_id`` in its group, ignoring null groups."""
    members = items.select(
        F.col(group_col).alias("group"), F.col("doc_id").alias("a")
    ).dropna()
    hubs = (
        members.groupBy("group")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b != last")
    )
    return (
        join_skewed_aggregate(members, hubs, "group").filter("a != b").select("a", "b")
    )


def _balance_loads(df: DataFrame, total_size: int, loads: list[int]) -> DataFrame:
    """Assign each row a ``shard`` so as to even out ``loads``. Row sizes must sum to ``total_size``."""
    cumulative_loads = itertools.accumulate(sorted(loads))
    target_load = min(
        (total_size + load) / n_shards
        for n_shards, load in enumerate(cumulative_loads, 1)
    )
    shard_ends = list(
        itertools.accumulate(max(target_load - load, 0.0) for load in loads)
    )
    with_offsets = with_hash_ordered_cumsum(
        df, [], ["node", "size"], F.col("size"), "size_before"
    )
    midpoint = F.col("size_before") + F.col("size") / 2
    shard = F.least(
        F.size(F.filter(F.lit(shard_ends), lambda end: end < midpoint)),
        F.lit(len(loads) - 1),
    )
    return with_offsets.withColumn("shard", shard).drop("size_before")


def _find_target_shards(
    nodes: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Find the ``target`` shard holding most of each node's neighbours, and the ``gain`` in uncut edges."""
    neighbour_shards = edges.join(
        nodes.selectExpr("node AS neighbour", "shard AS target"), "neighbour"
    )
    neighbour_counts = (
        neighbour_shards.groupBy("node", "target")
        .agg(F.count("*").alias("pull"))
        .join(nodes, "node")
    )
    is_current_shard = F.col("target") == F.col("shard")
    preference = F.struct(
        "pull", is_current_shard, F.xxhash64("node", "target", F.lit(iteration))
    )
    return neighbour_counts.groupBy("node", "size", "shard").agg(
        F.max_by("target", preference).alias("target"),
        (
            F.max("pull") - F.sum(F.when(is_current_shard, F.col("pull")).otherwise(0))
        ).alias("gain"),
    )


def _prioritise_moves(
    candidates: DataFrame, edges: DataFrame, n_shards: int, iteration: int
) -> DataFrame:
    """Return the candidate moves with a ``priority``, which is null for moves that should be deferred.

    Neighbours that move simultaneously could swap shards indefinitely. To prevent this, each node's gain is
    recomputed as if its higher-gain neighbours had already moved.
    """
    ranked = candidates.withColumn(
        "rank", F.struct("gain", F.xxhash64("node", F.lit(iteration)).alias("draw"))
    )
    neighbours = ranked.select(
        F.col("node").alias("neighbour"),
        F.struct("shard", "target", "rank").alias("other"),
    )
    neighbour_shard = F.expr("if(other.rank > rank, other.target, other.shard)")
    edge_gain = (neighbour_shard == F.col("target")).cast("long") - (
        neighbour_shard == F.col("shard")
    ).cast("long")
    candidate_edges = edges.join(ranked.filter("gain > 0"), "node").join(
        neighbours, "neighbour"
    )
    revised_gains = candidate_edges.groupBy("node", "size", "shard", "target").agg(
        F.sum(edge_gain).alias("gain")
    )
    n_buckets = max(1, _N_PRIORITY_BUCKETS // n_shards)
    bucket = F.pmod(F.xxhash64("node", "shard", F.lit(iteration)), F.lit(n_buckets))
    priority = (F.floor(F.log2("gain")) * n_buckets + bucket) * n_shards + F.col(
        "shard"
    )
    return revised_gains.withColumn("priority", F.when(F.col("gain") > 0, priority))


def _compute_admission_thresholds(
    buckets: list[Row], loads: list[int], capacity: float
) -> tuple[list[int | None], list[int]]:
    """Return the lowest priority that each shard admits, and the shard loads after those moves.

    All buckets are admitted initially, so that moves in opposite directions offset each other. Each shard
    that would exceed ``capacity`` then rejects its lowest-priority buckets.
    """
    new_loads = list(loads)
    admitted = [[] for _ in loads]
    for bucket in sorted(buckets, key=lambda bucket: -bucket.priority):
        admitted[bucket.target].append(bucket)
        new_loads[bucket.target] += bucket.size
        new_loads[bucket.shard] -= bucket.size
    while overloaded := [
        shard
        for shard, load in enumerate(new_loads)
        if load > max(capacity, loads[shard])
    ]:
        for shard in overloaded:
            bucket = admitted[shard].pop()
            new_loads[shard] -= bucket.size
            new_loads[bucket.shard] += bucket.size
    return [queue[-1].priority if queue else None for queue in admitted], new_loads


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_iterations: int,
) -> tuple[DataFrame, list[int]]:
    """Move nodes until no move is accepted or ``max_iterations`` is reached; return the nodes and shard loads."""
    load_by_shard = dict(nodes.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(n_shards)]
    for iteration in range(max_iterations):
        candidates = materialise(_find_target_shards(nodes, edges, iteration))
        if candidates.filter("gain > 0").isEmpty():
            break
        moves = materialise(_prioritise_moves(candidates, edges, n_shards, iteration))
        buckets = (
            moves.dropna()
            .groupBy("shard", "target", "priority")
            .agg(F.sum("size").alias("size"))
        )
        thresholds, loads = _compute_admission_thresholds(
            buckets.collect(), loads, capacity
        )
        if all(priority is None for priority in thresholds):
            break
        is_admitted = F.col("priority") >= F.lit(thresholds)[F.col("target")]
        updated_nodes = moves.select(
            "node",
            "size",
            F.when(is_admitted, F.col("target")).otherwise(F.col("shard")),
        )
        nodes = (
            candidates.filter("gain = 0")
            .select("node", "size", "shard")
            .union(updated_nodes)
        )
    return nodes, loads


def assign_shards(
    items: DataFrame,
    links: DataFrame,
    n_shards: int = 8,
    slack: float = 0.01,
    max_iterations: int = 10,
) -> DataFrame:
    """Add a ``shard`` and a contiguous, 0-based ``slot`` within it to ``items`` (``doc_id``, ``size``).

    ``links`` holds undirected id pairs ``a`` and ``b``. No move takes a shard more than the fraction ``slack``
    above the mean size, so a linked group too large for one shard is spread over several. Otherwise shards
    differ from the mean by about one document. Neighbour counts are pre-aggregated before each shuffle and hot
    join keys are split, so one document may link to any number of others. Each iteration is materialised, and
    only sizes summed by shard and bucket are collected to the driver.

    Duplicate links count once; self-links and links with a null or unknown id are ignored. Rows that share a
    linked id move together, rows with a null id have no links, and every row gets its own slot. A null size
    counts as 0, ties are broken by hash, and empty input gives empty output. Other columns are preserved, but
    existing ``shard`` and ``slot`` columns are replaced. ``items`` is read several times, so materialise it first.
    """
    rows = items.drop("shard", "slot").select(
        F.col("doc_id").alias("node"),
        F.zeroifnull("size").cast("long").alias("size"),
        F.struct("*").alias("item"),
    )
    symmetric_edges_sql = "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    edges = (
        links.filter("a != b")
        .selectExpr(symmetric_edges_sql)
        .distinct()
        .join(rows, "node", "left_semi")
    )
    edges = materialise(
        edges.join(rows.selectExpr("node AS neighbour"), "neighbour", "left_semi")
    )
    linked = (
        rows.join(edges.select("node").distinct(), "node")
        .groupBy("node")
        .agg(F.sum("size").alias("size"))
    )
    linked = materialise(linked)
    total_size, linked_size = (
        df.agg(F.zeroifnull(F.sum("size"))).first()[0] for df in (rows, linked)
    )

    nodes = materialise(_balance_loads(linked, linked_size, [0] * n_shards))
    nodes, loads = _propagate_labels(
        nodes, edges, n_shards, (1 + slack) * total_size / n_shards, max_iterations
    )
    unlinked = _balance_loads(
        rows.join(linked, "node", "left_anti"), total_size - linked_size, loads
    )
    assigned = materialise(rows.join(nodes.drop("size"), "node").unionByName(unlinked))
    return with_hash_ordered_cumsum(
        assigned, ["shard"], ["node", "size"], F.lit(1), "slot"
    ).select("item.*", "shard", "slot")


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, slots_per_file: int = 100_000
) -> None:
    """Write ``docs`` as Parquet to a new ``path``, partitioned by shard, with each file sorted by slot.

    ``assignments`` is the result of :func:`assign_shards`. Rows that share an id are all written at that id's
    lowest (shard, slot). Each shard is split into ranges of ``slots_per_file`` slots to parallelise the write.
    """
    positions = (
        assignments.groupBy("doc_id")
        .agg(F.min(F.struct("shard", "slot")).alias("place"))
        .alias("places")
    )
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("places.doc_id"))
    assigned = (
        docs.drop("shard", "slot")
        .alias("docs")
        .join(positions, same_id)
        .select("docs.*", "places.place.*")
    )
    repartitioned = assigned.repartition(
        "shard", F.floor(F.col("slot") / slots_per_file)
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
