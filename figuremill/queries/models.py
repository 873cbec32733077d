"""Entry points for individual warehouse models: observations, fact table, dimensions and review table."""

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators import (
    dimensions,
    fact,
    history,
    observations,
    quality,
    review,
    trends,
)
from figuremill.plans import upkeep
from figuremill.plans.build import DIM_COMPANY, DIM_METRIC, QUARANTINE
from figuremill.plans.upkeep import FACT, REVIEW, REVIEW_LAYOUT
from figuremill.queries.inputs import Inputs
from figuremill.schemas import RAW_EXTRACTIONS


def type_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's value and period into numbers and resolve its company."""
    return Inputs(spark, data_dir).typed()


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows that pass the staging checks, tagged with their provenance."""
    return Inputs(spark, data_dir).observations()


def quarantine_observations(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Store and return the raw rows that fail the staging checks, with their rejection reasons."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    return inputs.warehouse().replace(
        QUARANTINE, observations.get_rejected_rows(inputs["raw_extractions"])
    )


def rank_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all observations of each figure by source precedence."""
    return history.rank_observations(Inputs(spark, data_dir).observations())


def snapshot_fact(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Store, validate and return the fact table, with one row per company, quarter and metric."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    warehouse = inputs.warehouse(RAW_EXTRACTIONS)
    with warehouse.transaction():
        upkeep.discard_fact(warehouse)
        upkeep.update_fact(warehouse, inputs["entity_map"])
    return warehouse.read(FACT).select(*fact.FACT_COLUMNS)


def dim_company(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Store and return the company dimension."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    companies = dimensions.dim_company(inputs["raw_extractions"], inputs["entity_map"])
    return inputs.warehouse().replace(DIM_COMPANY, companies)


def dim_metric(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Validate the metric dictionary's key, then store and return the metric dimension."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    metric_dictionary = inputs["metric_dictionary"]
    quality.run_checks(quality.dictionary_checks(metric_dictionary)).require()
    return inputs.warehouse().replace(
        DIM_METRIC, dimensions.build_dim_metric(metric_dictionary)
    )


def metric_pivot(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Store and return the review table, with one row per company and quarter and one column per metric."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    warehouse = inputs.warehouse()
    with warehouse.transaction():
        upkeep.discard_review(warehouse)
        return warehouse.replace(
            REVIEW,
            review.pivot_metrics(inputs.fact("currency", "verification")),
            REVIEW_LAYOUT,
        )


def company_metric_history(
    spark: SparkSession, data_dir: str, name_start: str = "Vel", metric: str = "arr"
) -> DataFrame:
    """Return one metric's time series for companies whose name starts with ``name_start``."""
    facts = fact.build_snapshot_fact(
        Inputs(spark, data_dir).observations_named(name_start), ("currency",)
    )
    return trends.metric_history(facts, name_start, metric)


def observation_drilldown(
    spark: SparkSession, data_dir: str, name_start: str = "Vel", period: str = "Q2 2025"
) -> DataFrame:
    """Return one quarter's source observations for companies whose name starts with ``name_start``."""
    return observations.drill_down(
        Inputs(spark, data_dir).observations_named(name_start), name_start, period
    )
