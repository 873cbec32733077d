"""Build classifier records, either with a language model or from the alias list alone."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.filenames import report_period
from figuremill.functions.text import WHITE_SPACE, clean_lines, collapse_whitespace
from figuremill.operators.harvest import extract_pairs
from figuremill.operators.labels import (
    FIGURE_KEY,
    map_labels,
    filter_single_company_rows,
)
from figuremill.operators.prose import find_prose_figures
from figuremill.operators.records import CLAIM_FIELDS, COMPANY_FIELDS
from figuremill.sources import model_client
from figuremill.sources.model_client import Client, RateLimits
from figuremill.vocabulary import METRICS, NOTE_TYPES, UNKNOWN

METRIC_MEANINGS = {
    "recognized_revenue": "revenue earned in the quarter; of several revenue lines, the total",
    "arr": "annual recurring revenue at the quarter's end",
    "gross_margin": "gross profit as a share of revenue",
    "ebitda": "earnings before interest, tax, depreciation and amortisation",
    "net_dollar_retention": "net retention of revenue, in whatever currency",
    "logo_churn": "the share of customers lost",
    "cash_balance": "cash held, with or without equivalents",
    "monthly_net_burn": "net cash spent; give it as printed even if it covers a whole quarter",
    "headcount": "the number of people employed at the quarter's end",
}
_METRIC_LIST = "\n".join(f"{metric:<22}{METRIC_MEANINGS[metric]}" for metric in METRICS)

INSTRUCTIONS = f"""\
You are given the text of a quarterly report to investors. Its tables are flattened to one cell per line.
Answer with one JSON record that lists, for every company the report covers, its figures for these metrics:

{_METRIC_LIST}

Each figure is checked against the text afterwards, so copy its label and value character for character,
and leave out a metric that the report doesn't state. A table row gives one figure per quarter column;
without such columns it belongs to the report's own quarter. Write quarters like "Q2 2025". A figure that
only a sentence or footnote gives counts too, but not one that merely recalls an earlier quarter.

Use a figure's notes for anything that makes it hard to compare: a different definition or time span, a
choice between lines, or a source outside the tables. Name the company as the text does, and the currency
by its three-letter code, or "unknown". Put changes of the company's name or identity in entity_notes, and
changes of a metric's name or definition in definition_notes.
"""

# Regex patterns for the names and symbols of each reporting currency.
CURRENCY_NAMES = {
    "CAD": r"Canadian dollars?|C\$",
    "AUD": r"Australian dollars?|A\$",
    "USD": r"(?:US|United States) dollars?|\$",
    "GBP": "pounds? sterling|sterling|£",
    "EUR": "euros?|€",
    "JPY": "(?:Japanese )?yen|¥",
    "SEK": "(?:Swedish )?kron(?:a|or)",
    "CHF": "Swiss francs?",
}
_CURRENCY_DECLARATION_PATTERN = (
    "(?:books in|(?:given|stated|reported|presented|expressed|are) in|currency is) "
)


def _object_schema(properties: dict) -> dict:
    return {
        "type": "object",
        "properties": properties,
        "required": list(properties),
        "additionalProperties": False,
    }


def answer_schema() -> dict:
    """Return the JSON schema of a record that :func:`~figuremill.operators.records.check_records` accepts."""
    string = {"type": "string"}
    nullable_string = {"type": ["string", "null"]}
    claim = dict.fromkeys(CLAIM_FIELDS, string) | {
        "canonical_metric": string | {"enum": list(METRICS)},
        "notes": nullable_string,
    }
    company = dict.fromkeys(COMPANY_FIELDS, string) | {
        "metrics": {"type": "array", "items": _object_schema(claim)}
    }
    return _object_schema(
        {"companies": {"type": "array", "items": _object_schema(company)}}
        | dict.fromkeys(NOTE_TYPES, nullable_string)
    )


def extract_records_with_model(
    documents: DataFrame, client_factory: Callable[[], Client], limits: RateLimits
) -> DataFrame:
    """Call the model for each document and return its ``record_json``, or an ``error`` on failure.

    Every action on the result calls the model again, so write it out before using it.
    """
    # Pickle the client module by value, so executors don't need this package installed.
    cloudpickle.register_pickle_by_value(model_client)
    caller = model_client.RateLimitedCaller(
        client_factory, INSTRUCTIONS, answer_schema(), limits
    )
    texts = documents.select("source_file", "report_text").repartition(
        limits.parallel_calls, "source_file"
    )
    return texts.mapInArrow(caller, model_client.ANSWER_SCHEMA)


def _extract_currency_mention(text_col: str) -> Column:
    """Extract the report's declared currency, falling back to the first currency symbol before a number."""
    currency_pattern = "|".join([*CURRENCY_NAMES, *CURRENCY_NAMES.values()])
    declared = F.regexp_extract(
        text_col,
        rf"{_CURRENCY_DECLARATION_PATTERN}({currency_pattern})(?!\w)".replace(
            " ", f"{WHITE_SPACE}+"
        ),
        1,
    )
    return F.coalesce(
        F.nullif(collapse_whitespace(declared), F.lit("")),
        F.regexp_extract(text_col, r"([AC]?\p{Sc})-?[0-9]", 1),
    )


def _currency_code(mention: Column) -> Column:
    codes = [
        F.when(mention.rlike(rf"\A(?:{code}|{pattern})\z"), code)
        for code, pattern in CURRENCY_NAMES.items()
    ]
    return F.coalesce(*codes, F.lit(UNKNOWN))


def extract_records_with_aliases(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build a record for each single-company report from figures matched by the alias list, without a model.

    The company name is the report's first line, so an empty report has no company. Labels missing from the
    alias list are not extracted, and no document-level notes are produced.
    """
    reports = filter_single_company_rows(documents)
    prose_figures = find_prose_figures(reports, aliases).withColumns(
        {
            "value_raw": F.col("value_short"),
            "notes": F.concat(F.lit("From the text: "), "sentence"),
        }
    )
    best_match = F.min(
        F.struct("priority", "line_no", F.struct(*CLAIM_FIELDS, "notes").alias("claim"))
    )
    claims = (
        map_labels(extract_pairs(reports), aliases)
        .unionByName(prose_figures, allowMissingColumns=True)
        .groupBy(*FIGURE_KEY)
        .agg(best_match["claim"].alias("claim"))
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list("claim")).alias("metrics"))
    )
    companies = reports.withColumn(
        "mention", _extract_currency_mention("report_text")
    ).select(
        "source_file",
        F.get(clean_lines("report_text"), 0).alias("company_name"),
        report_period("source_file").alias("period"),
        _currency_code(F.col("mention")).alias("currency"),
    )
    company = F.struct(
        *COMPANY_FIELDS, F.coalesce("metrics", F.array()).alias("metrics")
    )
    record = F.struct(
        F.array_compact(F.array(F.when(F.isnotnull("company_name"), company))).alias(
            "companies"
        )
    )
    return companies.join(claims, "source_file", "left").select(
        "source_file", F.to_json(record).alias("record_json")
    )
