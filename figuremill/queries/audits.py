"""Data quality checks, audit reports and data profiles for analyst review."""

import logging

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators import dimensions, profiling, quality, review
from figuremill.operators.observations import tag_provenance
from figuremill.queries.inputs import Inputs

log = logging.getLogger(__name__)


def quality_verdict(spark: SparkSession, data_dir: str) -> quality.Verdict:
    """Run all twenty checks on lookups, parsed rows, facts and dimensions, and return the overall verdict."""
    inputs = Inputs(spark, data_dir)
    entity_map = inputs["entity_map"]
    metric_dictionary = inputs["metric_dictionary"]
    companies = dimensions.dim_company(inputs["raw_extractions"], entity_map)
    return quality.run_checks(
        quality.entity_map_checks(entity_map)
        + quality.dictionary_checks(metric_dictionary)
        + quality.observation_checks(tag_provenance(inputs.typed()))
        + quality.fact_checks_and_warnings(inputs.fact(), metric_dictionary)
        + quality.dimension_checks(
            companies, dimensions.build_dim_metric(metric_dictionary)
        )
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`quality_verdict`, log the verdict and return one row per check."""
    verdict = quality_verdict(spark, data_dir)
    log.log(logging.INFO if verdict.passed else logging.WARNING, "checks %s", verdict)
    return verdict.to_frame(spark)


def cross_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for figures with conflicting values across sources."""
    return quality.find_cross_source_conflicts(Inputs(spark, data_dir).fact())


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for figures whose unit does not match the metric dictionary."""
    inputs = Inputs(spark, data_dir)
    return quality.find_unit_mismatches(inputs.fact(), inputs["metric_dictionary"])


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded figures that could not be fully verified against their report's tables."""
    return review.build_review_queue(Inputs(spark, data_dir)["raw_extractions"])


def fact_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact that needs review, with its source wording and document notes."""
    inputs = Inputs(spark, data_dir)
    return review.build_audit_trail(
        inputs.fact("reported_label", "verification", "notes"), inputs["document_notes"]
    )


def duplicate_grain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (company, period, metric) keys within a document."""
    return profiling.find_grain_duplicates(Inputs(spark, data_dir)["raw_extractions"])


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric names and verification tiers in the raw table that are not accepted values."""
    return profiling.find_unaccepted_values(Inputs(spark, data_dir)["raw_extractions"])


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric's raw value formats to identify those that are parsed incorrectly."""
    return profiling.profile_value_formats(Inputs(spark, data_dir)["raw_extractions"])


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each quarter's end and the loading of its documents."""
    return profiling.filing_delays(Inputs(spark, data_dir)["raw_extractions"])


def snapshot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each multi-company snapshot and the companies' own reports."""
    inputs = Inputs(spark, data_dir)
    return profiling.snapshot_agreement(inputs.observations(), inputs.fact())


def company_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality ratios and counts for each company."""
    inputs = Inputs(spark, data_dir)
    return profiling.company_scorecard(
        inputs.fact("verification"), inputs["metric_dictionary"]
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each metric, by unit and currency."""
    return profiling.metric_quantiles(Inputs(spark, data_dir).observations())


def approx_coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct document, name and label counts, per load month and cumulatively."""
    return profiling.coverage_growth(Inputs(spark, data_dir)["raw_extractions"])
