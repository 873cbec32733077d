"""Maps extracted labels to metrics using the alias list, and finds labels that have no alias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.filenames import is_snapshot
from figuremill.functions.text import normalise_label, normalise_value
from figuremill.sources.scratch import materialise

FIGURE_KEY = ["source_file", "period", "canonical_metric"]


def filter_single_company_rows(df: DataFrame) -> DataFrame:
    """Keep rows from single-company files. In snapshots, the same label is shared by many companies."""
    return df.filter(~is_snapshot("source_file"))


def _with_label_norm(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("label_norm", normalise_label("label_raw"))


def join_aliases(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Inner join pairs to aliases on the normalised label, adding the metric and priority."""
    return _with_label_norm(pairs).join(aliases, "label_norm")


def map_labels(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Select one figure per report, period and metric, ranked by alias priority and then line number."""
    best_match = F.min(F.struct("priority", "line_no", "label_raw", "value_raw"))
    return (
        join_aliases(filter_single_company_rows(pairs), aliases)
        .groupBy(*FIGURE_KEY)
        .agg(best_match.alias("best"), F.count("*").alias("n_candidates"))
        .select(
            *FIGURE_KEY,
            F.col("best.label_raw").alias("reported_label"),
            "best.value_raw",
            "best.line_no",
            "best.priority",
            "n_candidates",
        )
    )


def compare_with_claims(mapped_figures: DataFrame, claims: DataFrame) -> DataFrame:
    """Reconcile the alias-mapped figures with the classifier's claims by key and value."""
    claims_by_key = claims.groupBy(*FIGURE_KEY).agg(
        F.count("*").alias("n_claims"),
        F.collect_set(normalise_value("value_raw")).alias("claimed_values"),
    )
    outcome = (
        F.when(F.isnull("n_claims"), "missed")
        .when(F.isnull("value_raw"), "claim_only")
        .when(F.array_contains("claimed_values", normalise_value("value_raw")), "agree")
        .otherwise("differ")
    )
    return mapped_figures.join(claims_by_key, FIGURE_KEY, "full").select(
        *FIGURE_KEY,
        F.col("value_raw").alias("alias_value"),
        F.zeroifnull("n_claims").alias("n_claims"),
        outcome.alias("outcome"),
    )


def find_frequent_labels(
    pairs: DataFrame, aliases: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the labels that account for at least ``min_share`` of all pairs, with their metric if mapped.

    Thanks to partial aggregation, exact counts shuffle no more data than an approximate sketch would,
    and they avoid merging all the sketches in a single task.
    """
    counts = materialise(
        _with_label_norm(pairs).groupBy("label_norm").agg(F.count("*").alias("n_pairs"))
    )
    total = counts.agg(F.sum("n_pairs")).scalar()
    frequent = counts.filter(F.col("n_pairs") / total >= min_share)
    return frequent.join(
        aliases.select("label_norm", "canonical_metric"), "label_norm", "left"
    )


def _segment(
    text_col: str,
    length: Column,
    segment_no: Column,
    n_segments: int,
    shift: Column | int = 0,
) -> Column:
    """Extract a segment of ``text_col``, using the boundaries for a string of ``length`` offset by ``shift``."""
    start, end = (
        F.floor(length * (segment_no + step) / n_segments).cast("int")
        for step in (0, 1)
    )
    return F.when(
        start + shift >= 0, F.substr(text_col, start + shift + 1, end - start)
    )


def find_nearest_aliases(
    labels: DataFrame, aliases: DataFrame, max_distance: int
) -> DataFrame:
    """Find the closest alias within ``max_distance`` edits, if any, for each distinct ``label_norm``.

    To avoid a cross join, each alias is split into ``max_distance + 1`` segments. A label within the
    threshold must contain one of them unchanged and near its original position. An equi-join on the
    segments generates candidates with no false negatives, and Levenshtein distance is computed only
    for those (Li et al., "Pass-Join", 2011).
    """
    n_segments = max_distance + 1
    length = F.col("length")
    segment_no = F.col("segment_no")
    shift = F.col("shift")
    segment_numbers = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    segment_index = (
        aliases.select(
            F.col("label_norm").alias("nearest_alias"),
            F.col("canonical_metric").alias("suggested_metric"),
        )
        .withColumns(
            {"length": F.length("nearest_alias"), "segment_no": segment_numbers}
        )
        .withColumn(
            "segment", _segment("nearest_alias", length, segment_no, n_segments)
        )
    )
    label_length = F.length("label_norm")
    probes = (
        labels.select("label_norm")
        .withColumn(
            "length",
            F.explode(
                F.sequence(label_length - max_distance, label_length + max_distance)
            ),
        )
        .withColumn("segment_no", segment_numbers)
        .withColumn("shift", F.explode(F.sequence(-segment_no, segment_no)))
        .filter(
            (length >= 0)
            & (F.abs(label_length - length - shift) <= max_distance - segment_no)
        )
        .withColumn(
            "segment", _segment("label_norm", length, segment_no, n_segments, shift)
        )
    )
    return (
        probes.join(segment_index, ["length", "segment_no", "segment"])
        .withColumn("edit_distance", F.levenshtein("label_norm", "nearest_alias"))
        .filter(F.col("edit_distance") <= max_distance)
        .groupBy("label_norm")
        .agg(
            F.min(F.struct("edit_distance", "nearest_alias", "suggested_metric")).alias(
                "nearest"
            )
        )
        .select(
            "label_norm",
            "nearest.nearest_alias",
            "nearest.edit_distance",
            "nearest.suggested_metric",
        )
    )


def find_unmapped_labels(
    pairs: DataFrame, aliases: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return the extracted labels that have no alias, with their counts and the nearest known alias."""
    unmapped = materialise(
        _with_label_norm(pairs)
        .groupBy("label_norm")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("source_file").alias("n_documents"),
        )
        .join(aliases, "label_norm", "left_anti")
    )
    return unmapped.join(
        find_nearest_aliases(unmapped, aliases, max_distance), "label_norm", "left"
    )
