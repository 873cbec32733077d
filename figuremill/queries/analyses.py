"""Analytical queries on company metrics: growth, runway, rankings, totals and reporting changes."""

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators import trends
from figuremill.queries.inputs import Inputs


def metric_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth for each figure."""
    return trends.metric_growth(Inputs(spark, data_dir).comparable_facts())


def trailing_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's revenue over the trailing four calendar quarters."""
    return trends.trailing_year_revenue(Inputs(spark, data_dir).comparable_facts())


def fit_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each company's quarterly growth rate and forecast the revenue in its next report."""
    return trends.revenue_trend(Inputs(spark, data_dir).comparable_facts())


def cash_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's cash runway in months at its reported burn rate."""
    return trends.cash_runway(
        Inputs(spark, data_dir).comparable_facts("reported_label")
    )


def latest_company_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest figure for each company and metric, with its staleness."""
    return trends.latest_figures(
        Inputs(spark, data_dir).comparable_facts("currency", "verification")
    )


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to each company's typical values, such as scale errors."""
    return trends.metric_outliers(Inputs(spark, data_dir).comparable_facts())


def quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals across all companies by quarter and currency."""
    return trends.quarterly_totals(
        Inputs(spark, data_dir).comparable_facts("currency", "verification")
    )


def peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies against their peers for each metric and quarter."""
    return trends.peer_ranks(Inputs(spark, data_dir).comparable_facts("currency"))


def fact_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monetary values to US dollars using the exchange rate as of quarter end."""
    inputs = Inputs(spark, data_dir)
    return trends.convert_to_usd(inputs.fact("currency"), inputs["fx_rates"])


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in a company's label for a metric, which may indicate a changed definition."""
    return trends.label_drift(Inputs(spark, data_dir).fact("reported_label"))


def currency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in each company's reporting currency."""
    return trends.currency_changes(Inputs(spark, data_dir).fact("currency"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters for which a company's own report is missing."""
    return trends.reporting_gaps(Inputs(spark, data_dir).fact())
