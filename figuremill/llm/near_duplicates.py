"""Near-duplicate detection using locality-sensitive hashing (LSH) over HyperMinHash sketches.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a band key fall
into the same bucket. Candidate pairs are generated in two stages to avoid all-pairs comparison:

1. Each member is compared with the bucket's centre. This connects a near-duplicate cluster of any size with
   about one comparison per member.
2. A bucket is unresolved only if its non-centre members still span multiple groups. In small buckets, all
   cross-group pairs are compared. Members of large buckets, which usually share only a passage, are paired
   on their rarest shingles, which misses no edges (the prefix filter of Xiao et al., 2008).

Candidate pairs are filtered on estimated Jaccard similarity, then verified against the exact shingle sets.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.llm.frames import filter_by_keys, temp_column_name, with_struct_fields
from figuremill.llm.hyperminhash import (
    band_keys,
    may_reach_threshold,
    shingle_sets,
    sketch,
)
from figuremill.llm.texts import map_texts, to_utf8_bytes, sanitise_text
from figuremill.operators.graph import connected_components
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.sources.scratch import materialise


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``
    percent. The LSH bands are tuned for 75 percent or more. ``small_bucket`` only selects the pairing strategy
    for an unresolved bucket.
    """

    percent: int = 75
    shingle_words: int = 5
    small_bucket: int = 16


def _meets_jaccard_threshold(
    likeness: SimilarityConfig, text_col_a: str, text_col_b: str
) -> Column:
    shingle_words = likeness.shingle_words
    percent = likeness.percent

    @F.arrow_udf("boolean")
    def meets_threshold_udf(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        @functools.lru_cache(maxsize=2)
        def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            tokens = text.lower().split()
            return set(
                zip(
                    *(
                        tokens[offset:]
                        for offset in range(min(shingle_words, len(tokens)))
                    ),
                    strict=False
                )
            )

        def meets_threshold(a: set, b: set) -> bool:
            n_shared = len(a & b)
            return n_shared > 0 and 100 * n_shared >= percent * (
                len(a) + len(b) - n_shared
            )

        pairs = zip(to_utf8_bytes(texts_a), to_utf8_bytes(texts_b), strict=True)
        return pa.array(
            [
                meets_threshold(extract_shingles(a), extract_shingles(b))
                for a, b in pairs
            ],
            pa.bool_(),
        )

    return meets_threshold_udf(text_col_a, text_col_b)


def _confirm(
    pairs: DataFrame, contenders: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate node pairs (``a``, ``b``) that meet the Jaccard threshold.

    Texts are joined only to pairs that pass the sketch filter, to limit shuffling.
    """

    def join_both_nodes(node_pairs: DataFrame, values: DataFrame) -> DataFrame:
        return node_pairs.join(values.toDF("a", "of_a"), "a").join(
            values.toDF("b", "of_b"), "b"
        )

    pairs = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    sketch_pairs = join_both_nodes(
        pairs, contenders.select("node", F.struct("registers", "n_shingles"))
    )
    filtered_pairs = sketch_pairs.filter(
        may_reach_threshold(likeness.percent / 100, F.col("of_a"), F.col("of_b"))
    ).select("a", "b")
    # Force a sort-merge join: near-duplicate texts compress so well that the planner might underestimate
    # their size and broadcast them.
    texts = contenders.select("node", "text").hint("merge")
    return (
        join_both_nodes(filtered_pairs, texts)
        .filter(_meets_jaccard_threshold(likeness, "of_a", "of_b"))
        .select("a", "b")
    )


def _lsh_bucket_members(node_sketches: DataFrame) -> DataFrame:
    """Return one row per ``node`` in each multi-node ``band`` bucket, with the bucket's ``size`` and ``centre``.

    The centre is the member with the largest total bucket size, a proxy for similarity to the other members.
    """
    bands = node_sketches.select(
        "node", F.explode(band_keys("registers")).alias("band")
    )
    bucket_sizes = (
        bands.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialise(join_skewed_aggregate(bands, bucket_sizes, "band"))
    scored_members = members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    centres = scored_members.groupBy("band").agg(
        F.max_by("node", F.struct("company", "node")).alias("centre")
    )
    return materialise(join_skewed_aggregate(members, centres, "band"))


def _filter_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one ``group``, adding the key's row count as ``n_holders``."""
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("n_holders"),
        (F.min("group") < F.max("group")).alias("mixed"),
    )
    return join_skewed_aggregate(df, key_stats.filter("mixed").drop("mixed"), key)


def find_prefix_filter_pairs(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) that include every match between ``nodes`` in different groups.

    ``nodes`` must have ``node``, ``group``, ``n_shingles`` and ``text`` columns. With shingles sorted by ascending
    frequency, the suffix starting at two sets' rarest shared shingle (of length ``room``) must be long enough in
    both to reach the required overlap. Boilerplate sorts last, so it only pairs texts that contain little else.
    """

    def hash_shingles(texts: pa.Array) -> list:
        return [
            [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, likeness.shingle_words)
            ]
        ]

    node_shingles = materialise(
        with_struct_fields(
            nodes, map_texts(hash_shingles, "shingles array<long>")
        ).drop("text")
    )
    shared_shingles = _filter_cross_group_keys(
        node_shingles.select(
            "node", "group", "n_shingles", F.explode("shingles").alias("shingle")
        ),
        "shingle",
    )
    suffix_length = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("n_holders"), "shingle")
    )

    def meets_min_overlap(overlap: Column, size_a: str, size_b: str) -> Column:
        return (100 + likeness.percent) * overlap.cast("long") >= likeness.percent * (
            F.col(size_a) + F.col(size_b)
        )

    ranked = shared_shingles.withColumn("room", suffix_length.cast("long")).drop(
        "n_holders"
    )
    probe_prefixes = materialise(
        ranked.filter(100 * F.col("room") >= likeness.percent * F.col("n_shingles"))
    )
    index_prefixes = probe_prefixes.filter(
        meets_min_overlap(F.col("room"), "n_shingles", "n_shingles")
    ).selectExpr(
        "shingle",
        "node AS b",
        "group AS group_b",
        "n_shingles AS size_b",
        "room AS room_b",
    )
    # Join on group-level bounds first to prune a node's own group and groups that cannot meet the threshold.
    group_bounds = index_prefixes.groupBy("shingle", "group_b").agg(
        F.min("size_b").alias("size_b"), F.max("room_b").alias("room_b")
    )
    can_match = (F.col("size_b") <= F.col("n_shingles")) & meets_min_overlap(
        F.least("room", "room_b"), "n_shingles", "size_b"
    )
    candidate_groups = probe_prefixes.join(group_bounds, "shingle").filter(
        can_match & (F.col("group") != F.col("group_b"))
    )
    pairs = (
        candidate_groups.drop("size_b", "room_b")
        .join(index_prefixes, ["shingle", "group_b"])
        .filter(can_match)
    )
    return pairs.selectExpr("node AS a", "b")


def _build_similarity_edges(
    node_sketches: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build edges (``a``, ``b``) that give the same connected components as the full similarity graph."""
    members = _lsh_bucket_members(node_sketches)
    texts = docs.select(F.col("doc_id").alias("node"), sanitise_text().alias("text"))
    texts = filter_by_keys(
        texts, F.col("node"), members.select("node").distinct(), "left_semi"
    ).distinct()
    candidates = materialise(with_struct_fields(texts, sketch(likeness.shingle_words)))

    non_centres = members.filter("node != centre")
    initial_components = connected_components(
        _confirm(
            non_centres.selectExpr("node AS a", "centre AS b"), candidates, likeness
        )
    )
    member_groups = non_centres.join(initial_components, "node", "left").selectExpr(
        "band", "size", "node", "coalesce(least, node) AS group"
    )
    unresolved = materialise(_filter_cross_group_keys(member_groups, "band"))

    is_small = F.col("size") <= likeness.small_bucket
    small_bucket_nodes = unresolved.filter(is_small)
    cross_group_pairs = small_bucket_nodes.join(
        small_bucket_nodes.selectExpr("band", "node AS b", "group AS group_b"), "band"
    ).filter("group < group_b")
    pairs = cross_group_pairs.selectExpr("node AS a", "b")
    large_bucket_nodes = unresolved.filter(~is_small).select("node", "group")
    if not large_bucket_nodes.isEmpty():
        large_bucket_nodes = candidates.select("node", "n_shingles", "text").join(
            large_bucket_nodes.distinct(), "node"
        )
        pairs = pairs.union(find_prefix_filter_pairs(large_bucket_nodes, likeness))
    return _confirm(pairs, candidates, likeness).union(initial_components)


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's minimum ID) and ``kept`` flag.

    Texts are tokenised on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle
    size produces one shingle; a null or blank text produces none and matches nothing. Rows that share an ID are
    treated as one document with the matches of all its texts. A row with a null ID matches nothing, has no
    component and is kept. Other columns are ignored, and empty input produces empty output.
    """
    sketches = materialise(
        with_struct_fields(
            docs.select("doc_id", "text"), sketch(likeness.shingle_words)
        ).drop("text")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    node_sketches = materialise(
        valid_sketches.groupBy("set_digest", "registers").agg(
            F.min("doc_id").alias("node")
        )
    )
    exact_match_edges = valid_sketches.join(node_sketches, "set_digest").select(
        "doc_id", "node"
    )
    components = connected_components(
        _build_similarity_edges(node_sketches, docs, likeness).union(exact_match_edges)
    ).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("least", "doc_id").alias("component_id"),
        F.isnull("least").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ID in each :func:`find_near_duplicate_groups` group.

    If several rows share that ID, the first in text order is kept. All rows with a null ID are kept, and all
    columns are preserved.
    """
    status_counts = (
        find_near_duplicate_groups(docs, likeness)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialise(status_counts.filter("NOT kept OR count > 1"))
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), duplicate_ids.select("doc_id"), "left_anti"
    )
    shared_id_docs = filter_by_keys(
        docs,
        F.col("doc_id"),
        duplicate_ids.filter("kept").select("doc_id"),
        "left_semi",
    )
    tiebreak_col = temp_column_name()
    rank_col = temp_column_name()
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("text"), tiebreak_col
    )
    ranked = shared_id_docs.withColumn(
        tiebreak_col, F.to_json(F.struct("*"))
    ).withColumn(rank_col, F.row_number().over(dedup_window))
    return unique_docs.union(
        ranked.filter(F.col(rank_col) == 1).drop(tiebreak_col, rank_col)
    )
