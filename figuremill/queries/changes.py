"""Queries that track changes to the fact table and to company names."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.functions.periods import timestamp_ntz_literal
from figuremill.operators import entities, fact, history
from figuremill.operators.deliveries import rows_to_load
from figuremill.operators.observations import build_observations
from figuremill.queries.inputs import Inputs


def touched_keys(
    spark: SparkSession, data_dir: str, built_before: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Find the keys to recompute in a fact table built from rows loaded before ``built_before``."""
    observations = Inputs(spark, data_dir).observations()
    processed_loads = observations.filter(
        F.col("loaded_at") < timestamp_ntz_literal(built_before)
    ).select(F.col("loaded_at").alias("max_loaded_at"))
    return fact.find_changed_keys(observations, processed_loads)


def fact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table changes for each pending delivery: new figures, changed values and added evidence."""
    inputs = Inputs(spark, data_dir)
    pending_rows = rows_to_load(
        inputs["incoming_extractions"], inputs["raw_extractions"]
    )
    return history.change_log(
        inputs.observations(), build_observations(pending_rows, inputs["entity_map"])
    )


def fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure's versions with validity intervals, for point-in-time queries as of any past load."""
    return history.fact_versions(Inputs(spark, data_dir).observations())


def restatement_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare originally reported figures with their latest restatements."""
    return history.restatements(Inputs(spark, data_dir).observations())


def entity_map_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each approved name mapping is used and which documents declare it."""
    inputs = Inputs(spark, data_dir)
    return entities.entity_map_evidence(
        inputs["entity_map"], inputs["raw_extractions"], inputs["document_notes"]
    )


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use matching figures to suggest renames missing from the entity map, for manual approval."""
    return entities.find_rename_candidates(Inputs(spark, data_dir).fact())


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of approved renames to its final name and flag cycles."""
    return entities.resolve_rename_chains(Inputs(spark, data_dir)["entity_map"])
