"""Grades the classifier's claims against the values extracted from each report's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.text import normalise_label, normalise_value
from figuremill.operators.harvest import (
    extract_pairs,
    parse_tables,
    scan_documents,
    explode_table_pairs,
)
from figuremill.operators.records import flatten_claims
from figuremill.schemas import EXTRACTION_COLUMNS
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import PAIR, TIERS, UNVERIFIED, VALUE_ONLY

CLAIM_KEY = ("source_file", "company_no", "claim_no")
GRADED_COLUMNS = (*CLAIM_KEY, *EXTRACTION_COLUMNS[1:])
DOWNGRADED = "downgraded"


def _with_tier(claims: DataFrame, pairs: DataFrame, output_col: str) -> DataFrame:
    """Add each claim's verification tier as ``output_col``, without dropping, duplicating or modifying claims.

    The tier is ``pair`` if the same document has the value for that period under the claimed label,
    ``value_only`` if it has it under another label, and ``none`` otherwise. A single join checks both
    value and label. Each join key is limited to one document and one record, so neither side is skewed.
    """
    join_keys = ["source_file", "period", "value_norm"]
    value_norm = normalise_value("value_raw")
    labels_by_value = (
        pairs.withColumn("value_norm", value_norm)
        .groupBy(*join_keys)
        .agg(F.collect_set(normalise_label("label_raw")).alias("labels"))
    )
    verification = (
        F.when(F.isnull("labels"), UNVERIFIED)
        .when(F.array_contains("labels", normalise_label("reported_label")), PAIR)
        .otherwise(VALUE_ONLY)
    )
    # Force a sort-merge join: the planner sizes the pairs from the compressed reports and might broadcast them.
    joined = claims.withColumn("value_norm", value_norm).join(
        labels_by_value.hint("merge"), join_keys, "left"
    )
    return joined.withColumn(output_col, verification)


def grade_claims(claims: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each classifier claim a ``verification`` tier by checking it against the extracted ``pairs``."""
    return _with_tier(claims, pairs, "verification").select(*GRADED_COLUMNS)


def regrade_figures(raw: DataFrame, decoded: DataFrame) -> DataFrame:
    """Regrade loaded figures against the pages of ``decoded`` files and compare with their stored tiers."""

    def tier_rank(tier_col: str) -> Column:
        return (
            F.when(F.col(tier_col) == PAIR, 2)
            .when(F.col(tier_col) == VALUE_ONLY, 1)
            .otherwise(0)
        )

    statuses = decoded.selectExpr(
        "source_file", "status AS file_status", "pages IS NOT NULL AS is_readable"
    )
    is_readable = F.col("is_readable")
    rank_delta = tier_rank("tier") - tier_rank("verification")
    outcome = (
        F.when(~is_readable, "unreadable")
        .when(rank_delta < 0, DOWNGRADED)
        .when(rank_delta > 0, "upgraded")
    )
    return _with_tier(
        raw.join(statuses, "source_file"),
        extract_pairs(scan_documents(decoded)),
        "tier",
    ).select(
        *[name for name in EXTRACTION_COLUMNS if name not in ("currency", "notes")],
        "file_status",
        F.when(is_readable, F.col("tier")).alias("regraded"),
        outcome.otherwise("same").alias("outcome"),
    )


def grade_reports(documents: DataFrame, checked_records: DataFrame) -> DataFrame:
    """Grade the claims of every file that has both a document and a valid record."""
    claims = flatten_claims(checked_records.join(documents, "source_file", "left_semi"))
    return grade_claims(claims, extract_pairs(documents))


def tier_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n_pair``, ``n_value_only`` and ``n_none``."""
    return [
        F.count_if(F.col("verification") == tier).alias(f"n_{tier}") for tier in TIERS
    ]


def tier_counts(graded_claims: DataFrame) -> DataFrame:
    """Count the claims per document, in total and by tier."""
    return graded_claims.groupBy("source_file").agg(
        F.count("*").alias("n_claims"), *tier_count_aggregates()
    )


def build_run_summary(documents: DataFrame, checked_records: DataFrame) -> DataFrame:
    """Summarise each document's line and pair counts, classifier record status and tier counts.

    Report text is read only once; all later steps use the materialised tables.
    """
    parsed_documents = materialise(parse_tables(documents))
    line_counts = parsed_documents.select("source_file", "n_lines")
    pairs = explode_table_pairs(parsed_documents)
    graded_claims = grade_claims(flatten_claims(checked_records), pairs)
    statuses = checked_records.select(
        "source_file", F.col("status").alias("record_status")
    )
    pair_counts = pairs.groupBy("source_file").agg(F.count("*").alias("n_harvested"))
    return (
        statuses.join(line_counts, "source_file", "right")
        .join(pair_counts, "source_file", "left")
        .join(tier_counts(graded_claims), "source_file", "left")
        .fillna({"record_status": "missing"})
        .fillna(0)
    )
