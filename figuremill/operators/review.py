"""The review table, and the lists of figures that need a second look."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.functions.periods import period_parts, seconds_since_epoch
from figuremill.operators.fact import has_source_conflict
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.schemas import EXTRACTION_COLUMNS, FACT_KEY, REVIEW_KEY
from figuremill.vocabulary import (
    DEFINITION_NOTES,
    ENTITY_NOTES,
    PAIR,
    UNVERIFIED,
    VALUE_ONLY,
)

# The review table's column for each metric.
METRIC_COLUMNS = {
    "recognized_revenue": "recognized_revenue_m",
    "arr": "arr_m",
    "gross_margin": "gross_margin_pct",
    "ebitda": "ebitda_m",
    "net_dollar_retention": "ndr_pct",
    "logo_churn": "logo_churn_pct",
    "cash_balance": "cash_m",
    "monthly_net_burn": "monthly_net_burn_m",
    "headcount": "headcount",
}


def value_for_metric(metric: str) -> Column:
    """A fact's value if it is of ``metric``, else null, which aggregates pass over."""
    return F.when(F.col("canonical_metric") == metric, F.col("value_num"))


@cache
def _review_aggregations() -> tuple[Column, ...]:
    verification = F.col("verification")
    return (
        F.max("currency").alias("currency"),
        *[
            F.max(value_for_metric(metric)).alias(column)
            for metric, column in METRIC_COLUMNS.items()
        ],
        F.count("*").alias("metrics_extracted"),
        F.count_if(verification == UNVERIFIED).alias("unverified_count"),
        F.count_if(verification == VALUE_ONLY).alias("review_count"),
        F.count_if("possible_restatement").alias("possible_restatements"),
        F.count_if(has_source_conflict()).alias("cross_source_conflicts"),
    )


def pivot_metrics(fact: DataFrame) -> DataFrame:
    """One row per company and period: a column per metric, and counters of what is doubtful."""
    return fact.groupBy(*REVIEW_KEY).agg(*_review_aggregations())


def get_review_page(review: DataFrame, size: int = 40) -> DataFrame:
    """The first ``size`` rows of the review table by company and time, numbered from 1.

    Each task keeps its own first rows, so the table is never sorted as a whole.
    """
    order = ["canonical_company", period_parts("period")["period_sort"], "period"]
    page = review.orderBy(*order).limit(size)
    return page.select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")


def build_review_queue(figures: DataFrame) -> DataFrame:
    """The figures that their report's tables did not fully confirm, verbatim."""
    return figures.filter(~F.col("verification").eqNullSafe(PAIR)).select(
        *EXTRACTION_COLUMNS
    )


def build_audit_trail(fact: DataFrame, notes: DataFrame) -> DataFrame:
    """Each unconfirmed or disputed fact with its wording, its caveat and its document's newest notes."""
    newest_first = F.struct(
        (-seconds_since_epoch(F.col("loaded_at"))).alias("age"), "note"
    )

    def newest(note_type: str) -> Column:
        return F.min(F.when(F.col("note_type") == note_type, newest_first))["note"]

    per_document = notes.groupBy("source_file").agg(
        newest(ENTITY_NOTES).alias("entity_note"),
        newest(DEFINITION_NOTES).alias("definition_note"),
    )
    doubtful = fact.filter(
        (F.col("verification") != PAIR) | ~F.col("cross_source_agrees")
    )
    return join_skewed_aggregate(doubtful, per_document, "source_file", "left").select(
        *FACT_KEY,
        "source_file",
        "reported_label",
        "value_raw",
        "verification",
        "cross_source_agrees",
        "notes",
        "entity_note",
        "definition_note",
    )
