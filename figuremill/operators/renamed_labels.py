"""Detect renamed table row labels using the figures repeated in comparison columns.

A comparison column repeats an earlier report's figure. If it does so under a different label, and none of
the company's reports contains both labels, the row was renamed.

A common figure such as "0" can appear under thousands of labels, so an all-pairs comparison is avoided. Labels
that occur in exactly the same documents are equivalent: they link to the same labels, so only one representative
(``speaker``) is compared. Each figure's representatives are compared with its rarest one, the primary anchor
(``hub``). Those that don't match are compared with the rarest one that did, the secondary anchor (``deputy``).
All that link to either anchor are connected. The few still unmatched are handled by blocking on a shared
document: representatives in the same group can never link, so only cross-group pairs are compared.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.text import normalise_label, normalise_value
from figuremill.operators.graph import connected_components
from figuremill.operators.labels import filter_single_company_rows
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.sources.scratch import materialise


def _get_label_occurrences(pairs: DataFrame) -> DataFrame:
    """Return each ``label`` with its ``figure`` and source file. The company is the first field of both structs."""
    company = F.col("file_company")
    label = F.struct(company, normalise_label("label_raw").alias("label_norm"))
    figure = F.struct(company, "period", normalise_value("value_raw").alias("value"))
    own_reports = filter_single_company_rows(pairs).filter(company.isNotNull())
    return own_reports.select(
        label.alias("label"), figure.alias("figure"), "source_file"
    )


def _with_document_fingerprint(usage: DataFrame) -> DataFrame:
    """Return each label with its document count and a 128-bit fingerprint of its document set."""
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(salt), "source_file")).alias(salt)
        for salt in ("high", "low")
    ]
    return usage.groupBy("label").agg(
        F.struct(F.count("*").alias("number"), *hash_parts).alias("documents")
    )


def _with_overlap(trials: DataFrame, usage: DataFrame) -> DataFrame:
    """Flag candidate pairs whose labels ``a`` and ``b`` co-occur in a document. Cheapest when ``a`` is rarer."""
    overlapping_pairs = (
        trials.select("a", "b")
        .distinct()
        .join(usage.toDF("a", "source_file"), "a")
        .join(usage.toDF("b", "source_file"), ["b", "source_file"], "left_semi")
        .select("a", "b", F.lit(True).alias("overlap"))
        .distinct()
    )
    return join_skewed_aggregate(trials, overlapping_pairs, ["a", "b"], "left").fillna(
        {"overlap": False}
    )


def _order_candidate_pair(left: Column, right: Column) -> list[Column]:
    """Return the labels of two ``(documents, speaker)`` structs as ``a`` and ``b``, with the rarer one first."""
    return [
        F.least(left, right)["speaker"].alias("a"),
        F.greatest(left, right)["speaker"].alias("b"),
    ]


def _get_cross_group_candidates(
    representatives: DataFrame, unmatched: DataFrame, usage: DataFrame
) -> DataFrame:
    """Pair each ``unmatched`` representative with those of the same figure not grouped under any of its documents.

    Each representative is grouped under whichever of its documents contains the most representatives of the figure.
    """
    occurrences = representatives.join(
        unmatched.select("figure").distinct(), "figure", "left_semi"
    ).join(usage.toDF("speaker", "source_file"), "speaker")
    counts_per_document = occurrences.groupBy("figure", "source_file").count()
    grouped = materialise(
        join_skewed_aggregate(
            occurrences, counts_per_document, ["figure", "source_file"]
        )
        .groupBy("figure", "speaker", F.struct("documents", "speaker").alias("one"))
        .agg(F.max_by("source_file", F.struct("count", "source_file")).alias("group"))
    )
    group_members = grouped.selectExpr("figure", "group", "one AS other")
    return (
        grouped.drop("group")
        .join(unmatched, ["figure", "speaker"], "left_semi")
        .join(group_members.select("figure", "group").distinct(), "figure")
        .join(usage.toDF("speaker", "group"), ["speaker", "group"], "left_anti")
        .join(group_members, ["figure", "group"])
        .select("figure", *_order_candidate_pair(F.col("one"), F.col("other")))
    )


def _build_rename_edges(
    occurrences: DataFrame, usage: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build enough ``a``-``b`` edges to connect all labels that share a figure but never a document."""
    figure_labels = occurrences.join(labels, "label")
    representatives = figure_labels.groupBy("figure", "documents").agg(
        F.min("label").alias("speaker")
    )
    frequency_key = F.struct("documents", "speaker")
    primary_anchors = representatives.groupBy("figure").agg(
        F.min(frequency_key)["speaker"].alias("hub"), F.count("*").alias("n_speakers")
    )
    candidates = materialise(
        join_skewed_aggregate(
            representatives, primary_anchors.filter("n_speakers > 1"), "figure"
        ).filter("speaker != hub")
    )
    primary_pairs = materialise(
        _with_overlap(
            candidates.withColumns({"a": F.col("hub"), "b": F.col("speaker")}), usage
        )
    )

    secondary_anchors = (
        primary_pairs.filter("NOT overlap")
        .groupBy("figure")
        .agg(F.min(frequency_key).alias("deputy"))
    )
    secondary_pairs = join_skewed_aggregate(
        primary_pairs.filter("overlap"), secondary_anchors, "figure"
    ).select(
        "figure", "speaker", *_order_candidate_pair(frequency_key, F.col("deputy"))
    )
    secondary_matches = materialise(
        _with_overlap(secondary_pairs, usage).filter("NOT overlap")
    )
    unmatched = primary_pairs.filter("overlap").join(
        secondary_matches, ["figure", "speaker"], "left_anti"
    )
    cross_group_pairs = _with_overlap(
        _get_cross_group_candidates(candidates, unmatched, usage), usage
    )
    edge_dfs = [
        df.filter("NOT overlap").select("figure", "a", "b")
        for df in (primary_pairs, secondary_matches, cross_group_pairs)
    ]
    edges = materialise(functools.reduce(DataFrame.union, edge_dfs))

    linked_representatives = edges.select(
        "figure", F.explode(F.array("a", "b")).alias("speaker")
    ).distinct()
    equivalent_labels = figure_labels.join(
        linked_representatives.join(labels.toDF("speaker", "documents"), "speaker"),
        ["figure", "documents"],
    )
    return edges.select("a", "b").union(equivalent_labels.select("speaker", "label"))


def link_renamed_labels(pairs: DataFrame) -> DataFrame:
    """Return each company's labels with the minimum label and size of their rename group (connected component)."""
    occurrences = materialise(_get_label_occurrences(pairs))
    usage = occurrences.select("label", "source_file").distinct()
    labels = materialise(_with_document_fingerprint(usage))
    components = connected_components(
        _build_rename_edges(occurrences, usage, labels)
    ).toDF("label", "least")
    component_sizes = components.groupBy("least").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped_labels = labels.join(components, "label", "left").withColumn(
        "least", F.coalesce("least", "label")
    )
    return join_skewed_aggregate(
        grouped_labels, component_sizes, "least", "left"
    ).select(
        "label.*",
        F.col("least.label_norm").alias("group_label"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
