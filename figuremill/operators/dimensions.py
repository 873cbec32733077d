"""Company and metric dimensions, and their star schema join with the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.functions.periods import period_parts
from figuremill.operators.observations import resolve_companies
from figuremill.schemas import FACT_KEY, REVIEW_KEY
from figuremill.vocabulary import UNKNOWN


def dim_company(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Build one row per company with its former names, reporting currency, document count and period range.

    Rows that fail the staging checks are included, since they still show that a company filed a document.
    Rows are pre-aggregated per document before names are resolved. The only collected array, the former
    names, has at most one element per entity map entry.
    """
    period_sort = period_parts("period")["period_sort"]
    per_document = (
        raw.filter(F.isnotnull("company_name"))
        .groupBy(
            "source_file", F.col("company_name").alias("reported_company"), "currency"
        )
        .agg(F.min(period_sort).alias("first"), F.max(period_sort).alias("last"))
    )
    resolved = resolve_companies(per_document, entity_map)
    former_names = F.array_sort(
        F.collect_set(F.nullif("reported_company", "canonical_company"))
    )
    return resolved.groupBy("canonical_company").agg(
        F.when(F.size(former_names) > 0, F.array_join(former_names, "; ")).alias(
            "former_names"
        ),
        F.max(F.nullif("currency", F.lit(UNKNOWN))).alias("reporting_currency"),
        F.count_distinct("source_file").alias("n_source_documents"),
        F.min("first").alias("first_period_sort"),
        F.max("last").alias("last_period_sort"),
    )


def build_dim_metric(metric_dictionary: DataFrame) -> DataFrame:
    """Build one row per metric in the dictionary, whether or not any company reports it."""
    return metric_dictionary.select("canonical_metric", "metric_type", "expected_unit")


def join_star_schema(
    fact: DataFrame, companies: DataFrame, metrics: DataFrame, review: DataFrame
) -> DataFrame:
    """Left-join each fact to its company and metric dimensions and the review table's ``metrics_extracted``."""
    return (
        fact.join(review.select(*REVIEW_KEY, "metrics_extracted"), REVIEW_KEY, "left")
        .join(companies, "canonical_company", "left")
        .join(metrics, "canonical_metric", "left")
        .select(
            *FACT_KEY,
            "metric_key",
            "value_num",
            "unit",
            "provenance",
            "n_sources",
            "possible_restatement",
            "former_names",
            "reporting_currency",
            "n_source_documents",
            "metric_type",
            "expected_unit",
            "metrics_extracted",
        )
    )
