"""Builds observations from raw figures: type casting, company resolution, validation and provenance."""

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.filenames import document_period, is_snapshot, source_type
from figuremill.functions.periods import is_parseable_period, period_parts
from figuremill.functions.values import is_parseable_value, value_number, value_unit
from figuremill.vocabulary import METRICS, OWN_REPORT, PRIOR_COLUMN, SNAPSHOT, TIERS

TYPED_COLUMNS = (
    "source_file",
    "canonical_company",
    "reported_company",
    "period",
    "currency",
    "canonical_metric",
    "reported_label",
    "value_raw",
    "verification",
    "notes",
    "loaded_at",
    "unit",
    "value_num",
    "period_quarter",
    "period_year",
    "period_sort",
)

# Maximum number of names in an IN filter pushed down to the scan.
MAX_NAMES_IN_FILTER = 1000


def resolve_companies(df: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Add ``canonical_company`` from the approved entity map, falling back to ``reported_company``.

    Lookups are exact and single-hop; fuzzy matching never merges companies. There is no broadcast hint
    because the map grows with the number of companies: Spark broadcasts it while its files are small,
    and otherwise shuffles and splits the skewed partitions.
    """
    mappings = entity_map.select(
        F.col("reported_name").alias("reported_company"), "canonical_company"
    )
    return df.join(mappings, "reported_company", "left").withColumn(
        "canonical_company", F.coalesce("canonical_company", "reported_company")
    )


def _cast_columns(resolved: DataFrame) -> DataFrame:
    parsed_cols = {
        "unit": value_unit("value_raw"),
        "value_num": value_number("value_raw"),
        **period_parts("period"),
    }
    return resolved.withColumns(parsed_cols).selectExpr(*TYPED_COLUMNS)


def parse_observations(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Resolve each raw row's company and parse its value and period into numeric columns.

    Unparseable fields become null; no errors are raised and no rows are dropped.
    """
    return _cast_columns(
        resolve_companies(
            raw.withColumnRenamed("company_name", "reported_company"), entity_map
        )
    )


@cache
def _provenance_tags() -> dict[str, Column]:
    doc_period = document_period("source_file")
    provenance = (
        F.when(is_snapshot("source_file"), SNAPSHOT)
        .when(F.col("period") == doc_period, OWN_REPORT)
        .otherwise(PRIOR_COLUMN)
    )
    return {
        "source_type": source_type("source_file"),
        "doc_period": doc_period,
        "provenance": provenance,
    }


def tag_provenance(typed_rows: DataFrame) -> DataFrame:
    """Tag each figure with its provenance: the report for its own quarter, another report, or a snapshot."""
    return typed_rows.withColumns(_provenance_tags())


@cache
def _staging_checks(company: str) -> dict[str, Column]:
    """Return the validation predicates a row must satisfy, keyed by rejection reason.

    The predicates use only raw columns, so they are pushed down to the scan, ahead of the join and casts.
    """
    return {
        "company": F.isnotnull(company),
        "period": is_parseable_period("period"),
        "metric": F.col("canonical_metric").isin(*METRICS),
        "value": is_parseable_value("value_raw"),
        "verification": F.col("verification").isin(*TIERS),
    }


def stage_observations(typed_rows: DataFrame) -> DataFrame:
    """Keep the typed rows that pass every staging check and tag them with their provenance."""
    is_valid = reduce(operator.and_, _staging_checks("reported_company").values())
    return tag_provenance(typed_rows.filter(is_valid))


def build_observations(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Parse and stage raw rows as observations."""
    return stage_observations(parse_observations(raw, entity_map))


def get_reported_names(companies: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Return each ``reported_company`` that resolves to one of the distinct ``companies``, with that company."""
    mappings = entity_map.withColumnRenamed("reported_name", "reported_company")
    identity_mappings = companies.withColumn(
        "reported_company", F.col("canonical_company")
    )
    unmapped = identity_mappings.join(mappings, "reported_company", "left_anti")
    return unmapped.unionByName(
        mappings.join(companies, "canonical_company", "left_semi")
    )


def get_observations_for_names(raw: DataFrame, reported_names: DataFrame) -> DataFrame:
    """Build observations only for the names returned by :func:`get_reported_names`."""
    resolved = raw.withColumnRenamed("company_name", "reported_company").join(
        reported_names, "reported_company"
    )
    return stage_observations(_cast_columns(resolved))


def get_observations_by_name_prefix(
    raw: DataFrame,
    entity_map: DataFrame,
    name_prefix: str,
    max_names: int = MAX_NAMES_IN_FILTER,
) -> DataFrame:
    """Return the observations of companies whose canonical name starts with ``name_prefix``.

    The reported name either has the prefix too, or maps to a name that does. If there are at most ``max_names``
    of the latter, they are collected and pushed down as a scan filter. This optimisation doesn't change the result.
    """
    matches_prefix = F.col("canonical_company").startswith(name_prefix)
    name = F.col("company_name")
    mappings = entity_map.filter(
        matches_prefix & ~F.col("reported_name").startswith(name_prefix)
    ).take(max_names + 1)
    if len(mappings) <= max_names:
        raw = raw.filter(
            name.startswith(name_prefix)
            | name.isin([row.reported_name for row in mappings])
        )
    return build_observations(raw, entity_map).filter(matches_prefix)


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by staging, with all failed checks listed in ``reasons``."""
    checks = _staging_checks("company_name")
    failure_reasons = [
        F.when(is_valid, None).otherwise(reason) for reason, is_valid in checks.items()
    ]
    return raw.withColumn("reasons", F.concat_ws(",", *failure_reasons)).filter(
        "reasons != ''"
    )


def drill_down(observations: DataFrame, name_prefix: str, period: str) -> DataFrame:
    """Return all source observations in ``period`` for companies whose name starts with ``name_prefix``."""
    predicate = F.col("canonical_company").startswith(name_prefix) & (
        F.col("period") == period
    )
    return observations.filter(predicate).select(
        "canonical_company",
        "period",
        "canonical_metric",
        "reported_company",
        "source_file",
        "provenance",
        "reported_label",
        "value_raw",
        "value_num",
        "unit",
        "verification",
        "notes",
        "loaded_at",
    )
