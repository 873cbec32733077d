"""Time series and peer analyses of the fact table.

Each window partition covers one company's standard-format periods, of which there are at most 400.
Peer groups do grow with the data, so peer ranking splits large groups across partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.functions.periods import (
    FIRST_QUARTER,
    LAST_QUARTER,
    is_standard_period,
    quarter_label,
    quarter_number,
    date_to_quarter_number,
)
from figuremill.functions.text import normalise_label
from figuremill.functions.values import relative_change
from figuremill.operators.quality import has_unexpected_unit, with_expected_unit
from figuremill.operators.review import value_for_metric
from figuremill.operators.skew import MAX_GROUP_ROWS, with_exclusive_running_total
from figuremill.schemas import FACT_KEY, REVIEW_KEY, SERIES_KEY
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import MONEY, OWN_REPORT, UNKNOWN, UNVERIFIED

REVENUE = "recognized_revenue"
CASH = "cash_balance"
BURN = "monthly_net_burn"


def _filter_standard_periods(fact_df: DataFrame) -> DataFrame:
    return fact_df.filter(is_standard_period("period")).withColumn(
        "quarter_no", quarter_number("period")
    )


def comparable_facts(fact_df: DataFrame, metric_dictionary: DataFrame) -> DataFrame:
    """Filter to facts with a standard period and the expected unit, and add ``quarter_no``."""
    return with_expected_unit(
        _filter_standard_periods(fact_df), metric_dictionary
    ).filter(~has_unexpected_unit())


def _filter_metrics(fact_df: DataFrame, *metrics: str) -> DataFrame:
    return fact_df.filter(F.col("canonical_metric").isin(*metrics))


def metric_history(fact_df: DataFrame, company_prefix: str, metric: str) -> DataFrame:
    """Return the time series of ``metric`` for companies whose canonical name starts with ``company_prefix``."""
    company_window = Window.partitionBy("canonical_company").orderBy(
        "period_sort", "period"
    )
    return (
        _filter_metrics(fact_df, metric)
        .filter(F.col("canonical_company").startswith(company_prefix))
        .select(
            *REVIEW_KEY,
            F.row_number().over(company_window).alias("seq_no"),
            "period_sort",
            "value_num",
            "unit",
            "currency",
            "value_raw",
            "provenance",
            "source_file",
            "possible_restatement",
        )
    )


def metric_growth(comparable_df: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth; null if the comparison quarter is missing."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("quarter_no")
    value = F.col("value_num")
    prev, year_ago = (
        F.max(value).over(series_window.rangeBetween(-lag, -lag)) for lag in (1, 4)
    )
    lagged_df = comparable_df.select(
        *FACT_KEY, value, prev.alias("previous_value"), year_ago.alias("year_ago_value")
    )
    return lagged_df.withColumns(
        {
            "qoq_growth": relative_change(value, F.col("previous_value")),
            "yoy_growth": relative_change(value, F.col("year_ago_value")),
        }
    )


def trailing_year_revenue(comparable_df: DataFrame) -> DataFrame:
    """Sum revenue over the trailing four calendar quarters; null unless all four were reported."""
    trailing_window = (
        Window.partitionBy("canonical_company")
        .orderBy("quarter_no")
        .rangeBetween(-3, 0)
    )
    n_quarters = F.count("*").over(trailing_window)
    return _filter_metrics(comparable_df, REVENUE).select(
        *REVIEW_KEY,
        F.col("value_num").alias("revenue_m"),
        n_quarters.alias("n_quarters"),
        F.when(n_quarters == 4, F.sum("value_num").over(trailing_window)).alias(
            "trailing_revenue_m"
        ),
    )


def revenue_trend(comparable_df: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Fit a log-linear trend per company to estimate quarterly growth and forecast next quarter's revenue."""
    log_revenue = F.ln("value_num")
    regression_df = (
        _filter_metrics(comparable_df, REVENUE)
        .filter("value_num > 0")
        .groupBy("canonical_company")
        .agg(
            F.count("*").alias("n_quarters"),
            F.regr_slope(log_revenue, "quarter_no").alias("slope"),
            F.avg(log_revenue).alias("mean_log"),
            F.avg("quarter_no").alias("mean_quarter"),
            (F.max("quarter_no") + 1).alias("next_quarter"),
        )
    )
    return regression_df.filter(F.col("n_quarters") >= min_quarters).select(
        "canonical_company",
        "n_quarters",
        F.exp("slope").alias("growth_factor"),
        quarter_label(F.col("next_quarter")).alias("next_period"),
        F.expr("exp(mean_log + slope * (next_quarter - mean_quarter))").alias(
            "expected_revenue_m"
        ),
    )


def cash_runway(comparable_df: DataFrame) -> DataFrame:
    """Compute cash runway in months. Burn labelled as quarterly is flagged, not converted to monthly."""
    is_quarterly_burn = (F.col("canonical_metric") == BURN) & F.col(
        "reported_label"
    ).ilike("%quarter%")
    cash_and_burn_df = (
        _filter_metrics(comparable_df, CASH, BURN)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.max(value_for_metric(CASH)).alias("cash_m"),
            F.max(value_for_metric(BURN)).alias("burn_m"),
            (F.count_if(is_quarterly_burn) > 0).alias("burn_is_quarterly"),
        )
    )
    burn = F.col("burn_m")
    runway = F.when((burn < 0) & ~F.col("burn_is_quarterly"), F.col("cash_m") / -burn)
    return cash_and_burn_df.dropna(subset=["cash_m", "burn_m"]).withColumn(
        "runway_months", runway
    )


def latest_figures(comparable_df: DataFrame) -> DataFrame:
    """Return the latest figure per company and metric, with its lag in quarters behind the company's latest."""
    output_cols = ("period", "value_num", "currency", "provenance", "verification")
    latest_df = (
        comparable_df.groupBy(*SERIES_KEY)
        .agg(F.max(F.struct("quarter_no", *output_cols)).alias("latest"))
        .select(*SERIES_KEY, "latest.*")
    )
    latest_quarter = F.max("quarter_no").over(Window.partitionBy("canonical_company"))
    return latest_df.select(
        *SERIES_KEY,
        *output_cols,
        (latest_quarter - F.col("quarter_no")).alias("quarters_stale"),
    )


def metric_outliers(
    comparable_df: DataFrame, min_facts: int = 8, threshold: float = 10.0
) -> DataFrame:
    """Return figures more than ``threshold`` median absolute deviations (MAD) from their series median."""
    window = Window.partitionBy(*SERIES_KEY)
    median_rank = F.ceil(F.col("n_facts") / 2)

    def with_lower_median(df: DataFrame, in_col: str, out_col: str) -> DataFrame:
        ranked_df = df.withColumn("place", F.row_number().over(window.orderBy(in_col)))
        return ranked_df.withColumn(
            out_col,
            F.max(F.when(F.col("place") == median_rank, F.col(in_col))).over(window),
        )

    eligible_df = comparable_df.withColumn("n_facts", F.count("*").over(window)).filter(
        F.col("n_facts") >= min_facts
    )
    with_median_df = with_lower_median(eligible_df, "value_num", "median_value")
    deviations_df = with_median_df.withColumn(
        "deviation", F.abs(F.col("value_num") - F.col("median_value"))
    )
    mad = F.col("median_deviation")
    return (
        with_lower_median(deviations_df, "deviation", "median_deviation")
        .filter((mad > 0) & (F.col("deviation") > threshold * mad))
        .select(*FACT_KEY, "value_num", "median_value", mad)
    )


def quarterly_totals(comparable_df: DataFrame) -> DataFrame:
    """Sum revenue, ARR, cash and headcount across companies, grouped by period and currency."""
    metric_by_column = {
        "revenue_m": REVENUE,
        "arr_m": "arr",
        "cash_m": CASH,
        "headcount": "headcount",
    }
    return (
        comparable_df.fillna({"currency": UNKNOWN})
        .groupBy("period", "currency")
        .agg(
            F.count_distinct("canonical_company").alias("n_companies"),
            F.count("*").alias("n_facts"),
            F.count_if(F.col("verification") == UNVERIFIED).alias("n_unverified"),
            *[
                F.sum(value_for_metric(metric)).alias(column)
                for column, metric in metric_by_column.items()
            ],
        )
    )


def peer_ranks(
    comparable_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Rank companies by metric within each quarter, comparing monetary values only within a currency.

    A peer group can contain every company, so ranks are computed from the counts of distinct values
    and then joined back to the figures.
    """
    peer_key = ["period", "canonical_metric", "peer_currency"]
    peer_currency = F.when(
        F.col("unit") == MONEY, F.coalesce("currency", F.lit(UNKNOWN))
    ).otherwise("any")
    figures_df = materialise(
        comparable_df.select(
            *FACT_KEY, peer_currency.alias("peer_currency"), "value_num"
        )
    )
    counts_df = figures_df.groupBy(*peer_key, "value_num").agg(
        F.count("*").alias("n_equal")
    )
    groups_df = counts_df.groupBy(*peer_key).agg(
        F.count("*").alias("group_rows"), F.sum("n_equal").alias("n_peers")
    )
    totals_df = with_exclusive_running_total(
        counts_df, groups_df, peer_key, ["value_num"], F.col("n_equal"), max_group_rows
    )
    n_peers = F.col("n_peers")
    n_below = F.col("total_before")
    return figures_df.join(totals_df, [*peer_key, "value_num"]).select(
        *figures_df.columns,
        n_peers,
        (n_peers - n_below - F.col("n_equal") + 1).alias("peer_rank"),
        (n_below / n_peers).alias("share_below"),
    )


def _get_quarter_end_rates(fx_rates: DataFrame) -> DataFrame:
    """Forward-fill quarter-end FX rates across standard quarters, yielding at most 400 rows per currency."""
    quarter = F.greatest(date_to_quarter_number("rate_date"), F.lit(FIRST_QUARTER))
    closing_rates_df = (
        fx_rates.filter(
            F.isnotnull("usd_per_unit")
            & (F.col("currency") != "USD")
            & (quarter <= LAST_QUARTER)
        )
        .groupBy("currency", quarter.alias("since"))
        .agg(
            F.max("rate_date").alias("rate_date"),
            F.max_by("usd_per_unit", "rate_date").alias("usd_per_unit"),
        )
    )
    next_rate_quarter = F.lead("since", default=LAST_QUARTER + 1).over(
        Window.partitionBy("currency").orderBy("since")
    )
    return closing_rates_df.withColumn("until", next_rate_quarter - 1).select(
        "currency",
        F.explode(F.sequence("since", "until")).alias("quarter_no"),
        "rate_date",
        "usd_per_unit",
    )


def convert_to_usd(fact_df: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert monetary figures to USD using the latest rate as of quarter end.

    The as-of lookup is precomputed on the rates table, so the fact table only needs an equi-join.
    """
    monetary_df = _filter_standard_periods(fact_df).filter(F.col("unit") == MONEY)
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("usd_per_unit"))
    return monetary_df.join(
        _get_quarter_end_rates(fx_rates), ["currency", "quarter_no"], "left"
    ).select(
        *FACT_KEY,
        "currency",
        "value_num",
        "rate_date",
        rate.alias("usd_per_unit"),
        (F.col("value_num") * rate).alias("value_usd_m"),
    )


def _is_own_report() -> Column:
    """Match own-report facts, whose period equals the one in the file name and is therefore standard."""
    return F.col("provenance") == OWN_REPORT


def label_drift(fact_df: DataFrame) -> DataFrame:
    """Find metrics whose normalised label changed since the company's previous report."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_sort")
    lagged_df = fact_df.filter(_is_own_report() & F.isnotnull("reported_label")).select(
        *FACT_KEY,
        F.lag("period").over(series_window).alias("previous_period"),
        F.lag("reported_label").over(series_window).alias("old_label"),
        F.col("reported_label").alias("new_label"),
    )
    return lagged_df.filter("old_label != new_label").filter(
        normalise_label("old_label") != normalise_label("new_label")
    )


def currency_changes(fact_df: DataFrame) -> DataFrame:
    """Find periods where a company's reporting currency changed since its previous report."""
    currency = F.upper("currency")
    period_currency_df = (
        fact_df.filter(_is_own_report() & (currency != UNKNOWN.upper()))
        .groupBy(*REVIEW_KEY)
        .agg(F.max(currency).alias("new_currency"))
    )
    company_window = Window.partitionBy("canonical_company").orderBy(
        quarter_number("period")
    )
    return period_currency_df.select(
        *REVIEW_KEY,
        F.lag("period").over(company_window).alias("previous_period"),
        F.lag("new_currency").over(company_window).alias("old_currency"),
        "new_currency",
    ).filter("old_currency != new_currency")


def reporting_gaps(fact_df: DataFrame) -> DataFrame:
    """Find missing quarters between a company's own reports and count the facts recovered from other sources."""
    quarter = F.col("quarter_no")
    is_reported = F.col("is_reported")
    coverage_df = (
        _filter_standard_periods(fact_df)
        .groupBy("canonical_company", quarter)
        .agg(
            F.bool_or(_is_own_report()).alias("is_reported"),
            F.count("*").alias("n_facts"),
        )
    )
    company_window = Window.partitionBy("canonical_company").orderBy(quarter)
    reported_quarter = F.when(is_reported, quarter)
    # Each row's range spans its own quarter (if unreported) and the empty quarters before the next row.
    ranges_df = coverage_df.withColumns(
        {
            "reported_before": F.max(reported_quarter).over(company_window),
            "reported_after": F.min(reported_quarter).over(
                company_window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "first": quarter + is_reported.cast("int"),
            "last": F.lead(quarter).over(company_window) - 1,
        }
    )
    missing_quarter = F.col("missing")
    return (
        ranges_df.dropna(subset=["reported_before", "reported_after"])
        .filter(F.col("first") <= F.col("last"))
        .withColumn("missing", F.explode(F.sequence("first", "last")))
        .select(
            "canonical_company",
            quarter_label(missing_quarter).alias("period"),
            quarter_label(F.col("reported_before")).alias("last_reported_period"),
            (F.col("reported_after") - F.col("reported_before") - 1).alias(
                "gap_length"
            ),
            F.when(missing_quarter == quarter, F.col("n_facts"))
            .otherwise(0)
            .alias("n_recovered_facts"),
        )
    )
