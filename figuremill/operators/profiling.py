"""Data profiling queries that surface quality issues in the raw and fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.functions.filenames import document_period, source_type
from figuremill.functions.periods import quarter_end, quarter_number
from figuremill.functions.values import (
    is_parseable_value,
    value_format_mask,
    value_unit,
)
from figuremill.operators.fact import has_source_conflict
from figuremill.operators.quality import has_unexpected_unit, with_expected_unit
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.schemas import FACT_KEY, REVIEW_KEY
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import METRICS, OWN_REPORT, PAIR, SNAPSHOT, TIERS, UNKNOWN

RAW_GRAIN = ("source_file", "company_name", "period", "canonical_metric")

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000

# HLL sketches use 2**14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_SIZE_LOG2 = 14


def find_grain_duplicates(raw: DataFrame) -> DataFrame:
    """Find duplicate rows per document, company, period and metric, and summarise how they differ.

    Duplicates are rare, so duplicate keys are found first and only their rows are compared.
    The join key is a struct of the grain columns, which makes the join null-safe.
    """
    with_grain = raw.withColumn("grain", F.struct(*RAW_GRAIN))
    duplicate_keys = materialise(
        raw.groupBy(*RAW_GRAIN)
        .count()
        .filter("count > 1")
        .select(F.struct(*RAW_GRAIN).alias("grain"))
    )
    variants = (
        with_grain.join(duplicate_keys, "grain", "left_semi")
        .groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
    )
    return variants.groupBy(*RAW_GRAIN).agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("value_raw").alias("n_values"),
        F.count_distinct("reported_label").alias("n_labels"),
        (F.count("*") == 1).alias("is_plain_repeat"),
    )


def find_unaccepted_values(raw: DataFrame) -> DataFrame:
    """Find metric names and tiers outside the accepted values, with their counts and first load time."""
    accepted = {"canonical_metric": METRICS, "verification": TIERS}
    invalid_values = {
        name: F.when(~F.col(name).isin(*values), F.col(name))
        for name, values in accepted.items()
    }
    return (
        raw.withColumns(invalid_values)
        .unpivot(
            ["source_file", "loaded_at"], list(accepted), "column_name", "bad_value"
        )
        .filter(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def profile_value_formats(raw: DataFrame) -> DataFrame:
    """Profile each metric's raw value formats and the unit parsed from each format.

    A format mask parses the same way as the values it represents, so parsing runs once per mask.
    """
    format_counts = (
        raw.dropna(subset=["canonical_metric", "value_raw"])
        .groupBy("canonical_metric", value_format_mask("value_raw").alias("shape"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("value_raw").alias("example_value"),
        )
    )
    return format_counts.select(
        "canonical_metric",
        "shape",
        value_unit("shape").alias("unit"),
        is_parseable_value("shape").alias("is_readable"),
        "n_rows",
        "n_files",
        "example_value",
    )


def filing_delays(raw: DataFrame) -> DataFrame:
    """Summarise the days from quarter end to first load, per quarter and source type.

    The percentiles are exact. They are computed from a histogram with one row per day of delay, so no task
    has to hold all of a quarter's files in memory.
    """
    files = (
        raw.groupBy("source_file")
        .agg(F.min("loaded_at").cast("date").alias("loaded_on"))
        .withColumns(
            {
                "doc_period": document_period("source_file"),
                "source_type": source_type("source_file"),
            }
        )
        .filter("doc_period != ''")
    )
    delay_days = F.datediff("loaded_on", quarter_end(quarter_number("doc_period")))
    histogram = files.groupBy(
        "doc_period", "source_type", delay_days.alias("days")
    ).agg(F.count("*").alias("n"))
    window = Window.partitionBy("doc_period", "source_type")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("days")),
            "total": F.sum("n").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("days"))
        )

    return cumulative_counts.groupBy("doc_period", "source_type").agg(
        F.sum("n").alias("n_files"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def snapshot_agreement(observations: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile each snapshot with the companies' own reports, counting matching and snapshot-only figures."""
    snapshot_figures = observations.filter(F.col("provenance") == SNAPSHOT).select(
        *FACT_KEY, "source_file", F.col("value_num").alias("stated_value")
    )
    joined = join_skewed_aggregate(
        snapshot_figures, fact.select(*FACT_KEY, "provenance", "value_num"), FACT_KEY
    )
    is_checked = F.col("provenance") == OWN_REPORT
    n_checked = F.count_if(is_checked)
    n_agreeing = F.count_if(is_checked & (F.col("stated_value") == F.col("value_num")))
    return joined.groupBy("source_file").agg(
        F.count("*").alias("n_observations"),
        F.count_distinct("canonical_company").alias("n_companies"),
        n_checked.alias("n_checked"),
        n_agreeing.alias("n_agreeing"),
        F.try_divide(n_agreeing, n_checked).alias("agreement_rate"),
        F.count_if(F.col("provenance") == SNAPSHOT).alias("n_snapshot_only"),
    )


def company_scorecard(fact: DataFrame, metric_dictionary: DataFrame) -> DataFrame:
    """Summarise data quality per company: verification, cross-checks, conflicts, restatements and unit mismatches."""
    flags = {
        "own": F.col("provenance") == OWN_REPORT,
        "verified": F.col("verification") == PAIR,
        "cross_checked": F.col("has_cross_source_check"),
        "conflicts": has_source_conflict(),
        "restatements": F.col("possible_restatement"),
        "unit_mismatches": has_unexpected_unit(),
    }
    per_period = (
        with_expected_unit(fact, metric_dictionary)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.count("*").alias("facts"),
            *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        )
    )
    n_facts = F.sum("facts")
    return per_period.groupBy("canonical_company").agg(
        n_facts.alias("n_facts"),
        F.count("*").alias("n_periods"),
        F.count_if(F.col("own") == 0).alias("n_periods_without_report"),
        (F.sum("verified") / n_facts).alias("verified_share"),
        (F.sum("cross_checked") / n_facts).alias("cross_checked_share"),
        F.sum("conflicts").alias("n_conflicts"),
        F.sum("restatements").alias("n_restatements"),
        F.sum("unit_mismatches").alias("n_unit_mismatches"),
    )


def metric_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per metric, unit and currency, as plausibility bands."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "value_num", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        observations.fillna({"currency": UNKNOWN})
        .groupBy("canonical_metric", "unit", "currency")
        .agg(
            F.count("*").alias("n_observations"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def coverage_growth(raw: DataFrame) -> DataFrame:
    """Estimate distinct files, names and labels per load month, plus cumulative distinct names and labels.

    Cumulative counts come from merging the monthly HLL sketches, so the table is scanned once and the only
    window runs over one row per month.
    """

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first to count those too.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_SIZE_LOG2
        )

    monthly_sketches = raw.groupBy(
        F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")
    ).agg(
        F.count("*").alias("n_rows"),
        build_sketch("source_file").alias("files"),
        build_sketch("company_name").alias("names"),
        build_sketch("reported_label").alias("labels"),
    )
    cumulative_window = Window.orderBy("load_month")
    return monthly_sketches.select(
        "load_month",
        "n_rows",
        *[
            F.hll_sketch_estimate(name).alias(f"n_{name}")
            for name in ("files", "names", "labels")
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"n_{name}_to_date"
            )
            for name in ("names", "labels")
        ],
    )
