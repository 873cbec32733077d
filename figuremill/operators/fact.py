"""The central fact: one figure per company, period and metric, with the other sources as evidence.

The fact is a single aggregate whose parts (a minimum, sums, extremes) can all be combined. That has
two consequences. A key with a huge number of sources shrinks to one row per task before the shuffle.
And a stored fact row stands in for all the observations behind it, so new observations are merged
without reading the old ones again.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.filenames import source_type
from figuremill.functions.periods import period_parts, timestamp_ntz_literal
from figuremill.functions.values import value_unit
from figuremill.schemas import FACT_KEY
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import OWN_REPORT, PRIOR_COLUMN

FACT_COLUMNS = (
    "canonical_company",
    "period",
    "period_year",
    "period_quarter",
    "period_sort",
    "canonical_metric",
    "currency",
    "value_num",
    "unit",
    "value_raw",
    "reported_label",
    "source_file",
    "source_type",
    "provenance",
    "verification",
    "n_sources",
    "has_cross_source_check",
    "cross_source_agrees",
    "possible_restatement",
    "notes",
    "max_loaded_at",
    "metric_key",
)

# The winner's descriptive columns, in the order in which they settle the last ties.
DETAIL_COLUMNS = ("reported_label", "currency", "verification", "notes")

# The load stamp of a fact that has never been built.
INITIAL_WATERMARK = datetime(1900, 1, 1)


@cache
def precedence(details: tuple[str, ...] = ()) -> Column:
    """An observation as a struct that sorts the preferred source first.

    Provenance decides, then file and printed value, then :data:`DETAILS` with nulls last. A field can
    only choose between rows that are equal in all fields before it, so the struct ends with the last
    of the ``details`` that the caller needs, and wide columns such as notes aren't even read.
    """
    provenance = F.col("provenance")
    rank = (
        F.when(provenance == OWN_REPORT, 1)
        .when(provenance == PRIOR_COLUMN, 2)
        .otherwise(3)
    )
    fields = [rank.alias("rank"), "source_file", "value_raw"]
    depth = max((DETAIL_COLUMNS.index(name) + 1 for name in details), default=0)
    for name in DETAIL_COLUMNS[:depth]:
        fields += [F.isnull(name).alias(f"no_{name}"), name]
    return F.struct(*fields, "provenance", "value_num")


def has_source_conflict() -> Column:
    """Whether a fact has several sources and they disagree."""
    return F.col("has_cross_source_check") & ~F.col("cross_source_agrees")


def metric_key() -> Column:
    """The fact's key as one string. No part of an observation's key is ever null."""
    return F.concat_ws("|", *FACT_KEY).alias("metric_key")


def _to_single_source_facts(observations: DataFrame) -> DataFrame:
    """Each observation as the fact that it would make on its own."""
    return observations.withColumns(
        {
            "n_sources": F.lit(1),
            "cross_source_agrees": F.lit(True),
            "has_prior_column_source": F.col("provenance") == PRIOR_COLUMN,
            "max_loaded_at": F.col("loaded_at"),
        }
    )


@cache
def _evidence_aggregates() -> tuple[Column, ...]:
    one_value = F.min("value_num") == F.max("value_num")
    return (
        F.sum("n_sources").alias("n_sources"),
        (F.bool_and("cross_source_agrees") & one_value).alias("cross_source_agrees"),
        F.bool_or("has_prior_column_source").alias("has_prior_column_source"),
        F.max("max_loaded_at").alias("max_loaded_at"),
    )


@cache
def _derived_columns() -> dict[str, Column]:
    """What follows from the key, the winner and the evidence, and so needn't go through the shuffle."""
    return {
        **period_parts("period"),
        "unit": value_unit("value_raw"),
        "source_type": source_type("source_file"),
        "has_cross_source_check": F.col("n_sources") > 1,
        "possible_restatement": F.col("has_prior_column_source")
        & ~F.col("cross_source_agrees"),
        "metric_key": metric_key(),
    }


def _merge_partial_facts(facts: DataFrame, details: tuple[str, ...]) -> DataFrame:
    """Turn facts built from separate sets of observations into the fact of all these observations."""
    settled = facts.groupBy(*FACT_KEY).agg(
        F.min(precedence(details)).alias("winner"), *_evidence_aggregates()
    )
    columns = [
        name for name in FACT_COLUMNS if name in details or name not in DETAIL_COLUMNS
    ]
    return (
        settled.select("*", "winner.*")
        .withColumns(_derived_columns())
        .selectExpr(*columns, "has_prior_column_source")
    )


def build_snapshot_fact(
    observations: DataFrame, details: tuple[str, ...] = DETAIL_COLUMNS
) -> DataFrame:
    """One fact per key of ``observations``, with those of the winner's ``details`` that are asked for.

    Beside :data:`FACT_COLUMNS` it has ``has_prior_column_source``, which :func:`revise_facts` needs.
    """
    return _merge_partial_facts(_to_single_source_facts(observations), details)


def upsert_facts(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """The facts of all observations, old and new: those behind ``facts``, and ``observations``."""
    return _merge_partial_facts(
        facts.unionByName(
            _to_single_source_facts(observations), allowMissingColumns=True
        ),
        DETAIL_COLUMNS,
    )


def find_changed_keys(observations: DataFrame, fact: DataFrame) -> DataFrame:
    """The keys with an observation newer than anything in ``fact``, and what a merge would do to each."""
    built_through = fact.agg(
        F.coalesce(F.max("max_loaded_at"), timestamp_ntz_literal(INITIAL_WATERMARK))
    ).scalar()
    newer = observations.withColumn("built_through", built_through).filter(
        "loaded_at > built_through"
    )
    touched = materialise(newer.select(*FACT_KEY, "built_through").distinct())
    # An aggregate straight after the join would keep a hot key from being split.
    counted = (
        materialise(observations.select(*FACT_KEY, "loaded_at").join(touched, FACT_KEY))
        .groupBy(*FACT_KEY, "built_through")
        .agg(
            F.count_if(F.col("loaded_at") > F.col("built_through")).alias("n_new"),
            F.count("*").alias("n_total"),
        )
    )
    action = F.when(F.col("n_new") == F.col("n_total"), "insert").otherwise("replace")
    return counted.select(
        *FACT_KEY, "n_new", "n_total", action.alias("merge_action"), "built_through"
    )
