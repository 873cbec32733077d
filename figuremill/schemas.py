"""Explicit table schemas and key columns. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema of string columns followed by explicitly typed columns."""
    columns = dict.fromkeys(string_columns, StringType()) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns of the two CSV handoff files, in header order.
EXTRACTION_COLUMNS = (
    "source_file",
    "company_name",
    "period",
    "currency",
    "canonical_metric",
    "reported_label",
    "value_raw",
    "verification",
    "notes",
)
NOTE_COLUMNS = ("source_file", "note_type", "note")

RAW_EXTRACTIONS = "raw_extractions"
DOCUMENT_NOTES = "document_notes"
RAW_TABLE_COLUMNS = {RAW_EXTRACTIONS: EXTRACTION_COLUMNS, DOCUMENT_NOTES: NOTE_COLUMNS}

FACT_KEY = ["canonical_company", "period", "canonical_metric"]
REVIEW_KEY = ["canonical_company", "period"]
SERIES_KEY = ["canonical_company", "canonical_metric"]

INPUT_TABLES = {
    "report_files": schema(
        "source_file", pages=ArrayType(StringType()), received_at=TimestampNTZType()
    ),
    "extraction_records": schema(
        "source_file", "record_json", extracted_at=TimestampNTZType()
    ),
    RAW_EXTRACTIONS: schema(*EXTRACTION_COLUMNS, loaded_at=TimestampNTZType()),
    DOCUMENT_NOTES: schema(*NOTE_COLUMNS, loaded_at=TimestampNTZType()),
    "incoming_extractions": schema(
        *EXTRACTION_COLUMNS, delivered_at=TimestampNTZType()
    ),
    "incoming_notes": schema(*NOTE_COLUMNS, delivered_at=TimestampNTZType()),
    "report_commentary": schema("source_file", "commentary"),
    "report_pdfs": schema("source_file", content=BinaryType()),
    "csv_files": schema("file_name", "csv_text"),
    "entity_map": schema("reported_name", "canonical_company"),
    "metric_dictionary": schema("canonical_metric", "metric_type", "expected_unit"),
    "label_aliases": schema("label_norm", "canonical_metric", priority=IntegerType()),
    "rename_labels": schema("source_file", declares_rename=BooleanType()),
    "fx_rates": schema("currency", rate_date=DateType(), usd_per_unit=DoubleType()),
}
