"""Validate the classifier's JSON records and flatten them into claims and notes."""

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.arrays import bind_once
from figuremill.vocabulary import METRICS, NOTE_TYPES

OK = "ok"
MALFORMED = "malformed"
BAD_SHAPE = "bad_shape"
UNKNOWN_METRIC = "unknown_metric"

# Required string fields for each company and each claim in a record.
COMPANY_FIELDS = ("company_name", "period", "currency")
CLAIM_FIELDS = ("canonical_metric", "period", "reported_label", "value_raw")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _record_schema(leaf_type: str, status_field: str) -> str:
    """Build the DDL schema of a record, with an extra ``status_field`` for detecting parse failures."""

    def format_fields(*names: str) -> str:
        return ", ".join(f"{name} {leaf_type}" for name in names)

    claims_schema = f"array<struct<{format_fields(*CLAIM_FIELDS, 'notes')}>>"
    companies_schema = (
        f"array<struct<{format_fields(*COMPANY_FIELDS)}, metrics {claims_schema}>>"
    )
    return f"struct<companies {companies_schema}, {format_fields(*NOTE_TYPES)}, {status_field} string>"


def _parse_single_json_object(json_text: Column, schema: str) -> Column:
    """Parse ``json_text`` with ``schema``, returning null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array and followed by a sentinel object holding its hash, which must parse as the second
    element. ``schema`` must include the sentinel's ``seal`` field.
    """
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    return bind_once(
        F.from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS),
        lambda values: F.when(F.get(values, 1)["seal"] == sentinel, F.get(values, 0)),
    )


def _has_string_fields(
    struct_col: Column, required: Sequence[str] = (), optional: Sequence[str] = ()
) -> Column:
    def get_json_type(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(struct_col[name]), F.lit("VOID"))

    conditions = [get_json_type(name) == "STRING" for name in required]
    conditions += [get_json_type(name).isin("STRING", "VOID") for name in optional]
    return reduce(operator.and_, conditions)


def _matches_schema(record: Column) -> Column:
    def is_valid_company(company: Column) -> Column:
        has_valid_claims = F.forall(
            company["metrics"],
            lambda claim: _has_string_fields(claim, CLAIM_FIELDS, ["notes"]),
        )
        return (
            _has_string_fields(company, COMPANY_FIELDS)
            & company["metrics"].isNotNull()
            & has_valid_claims
        )

    return (
        record["misfit"].isNull()
        & record["companies"].isNotNull()
        & _has_string_fields(record, optional=NOTE_TYPES)
        & F.forall(record["companies"], is_valid_company)
    )


def _has_unknown_metric(record: Column) -> Column:
    claims = F.flatten(record["companies"]["metrics"])
    return F.exists(claims, lambda claim: ~claim["canonical_metric"].isin(*METRICS))


@cache
def _parse_and_validate_record() -> Column:
    """Parse and validate ``record_json`` into a single-element ``array<struct<status, record>>``.

    Validation parses leaf fields as variants, because a string schema would silently coerce numbers.
    The content is parsed separately: Spark decodes a variant's text in the JVM's default
    charset, which corrupts accented characters on an executor without a UTF-8 locale.
    """
    json_text = F.col("record_json")

    def validate(variant_record: Column) -> Column:
        def build_result(content: Column) -> Column:
            error_status = F.when(
                _parse_single_json_object(json_text, "struct<seal string>").isNull(),
                MALFORMED,
            ).otherwise(BAD_SHAPE)
            status_expr = (
                F.when(content.isNull(), error_status)
                .when(_has_unknown_metric(content), UNKNOWN_METRIC)
                .otherwise(OK)
            )
            return bind_once(
                status_expr,
                lambda status: F.struct(
                    status.alias("status"),
                    F.when(status == OK, content).alias("record"),
                ),
            )

        return bind_once(
            F.when(
                _matches_schema(variant_record),
                _parse_single_json_object(json_text, _record_schema("string", "seal")),
            ),
            build_result,
        )

    # The parser sets the corrupt record column if the JSON is malformed, or an array or object has the wrong type.
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    return F.transform(
        F.array(F.from_json(json_text, _record_schema("variant", "misfit"), options)),
        validate,
    )


def check_records(records: DataFrame) -> DataFrame:
    """Add each record's validation ``status`` and, if that is ``ok``, its parsed content as ``record``."""
    # Use a generator to block predicate pushdown of status filters, which would parse the JSON again.
    return records.select("*", F.inline(_parse_and_validate_record()))


def drop_valid_record_json(checked_records: DataFrame) -> DataFrame:
    """Set ``record_json`` to null for valid records, which halves the storage needed."""
    return checked_records.withColumn(
        "record_json", F.when(F.col("status") != OK, F.col("record_json"))
    )


def get_record_statuses(checked_records: DataFrame) -> DataFrame:
    """Return each record's status, with company and claim counts if valid, or its raw JSON otherwise."""
    return drop_valid_record_json(checked_records).select(
        "source_file",
        "status",
        "record_json",
        F.array_size("record.companies").cast("bigint").alias("n_companies"),
        F.array_size(F.flatten("record.companies.metrics"))
        .cast("bigint")
        .alias("n_claims"),
    )


def get_invalid_records(checked_records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their status and raw JSON."""
    return checked_records.filter(F.col("status") != OK).select(
        "source_file", "status", "record_json"
    )


def flatten_claims(checked_records: DataFrame) -> DataFrame:
    """Flatten valid records into one row per claim, numbered by position in the record."""
    companies = checked_records.select(
        "source_file",
        F.posexplode("record.companies").alias("company_index", "company"),
    )
    claims = companies.select(
        "source_file",
        (F.col("company_index") + 1).alias("company_no"),
        "company.company_name",
        F.col("company.period").alias("report_period"),
        "company.currency",
        F.posexplode("company.metrics").alias("claim_index", "claim"),
    )
    return claims.select(
        "source_file",
        "company_no",
        (F.col("claim_index") + 1).alias("claim_no"),
        "company_name",
        "report_period",
        "currency",
        "claim.period",
        "claim.canonical_metric",
        "claim.reported_label",
        "claim.value_raw",
        F.coalesce("claim.notes", F.lit("")).alias("notes"),
    )


def document_notes(checked_records: DataFrame) -> DataFrame:
    """Flatten valid records into one row per non-empty note on company identity or metric definitions."""
    notes = checked_records.select(
        "source_file", *[f"record.{note_type}" for note_type in NOTE_TYPES]
    )
    return notes.unpivot("source_file", NOTE_TYPES, "note_type", "note").filter(
        "note != ''"
    )
