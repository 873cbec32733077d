"""Entry points for CSV import and export, and for loading deliveries into the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators import deliveries
from figuremill.plans.export import export_csv, read_export
from figuremill.plans.load import REJECTED_CSV_FILES, load_deliveries
from figuremill.queries.inputs import Inputs
from figuremill.schemas import DOCUMENT_NOTES, RAW_EXTRACTIONS
from figuremill.sources import csv_files


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each exported file's target table and validate its header and records."""
    return csv_files.check_files(Inputs(spark, data_dir).csv_files())


def read_extraction_csv(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Return the rows of all valid extraction files and record rejected files with the reason."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    files = inputs.csv_files()
    inputs.warehouse().replace(REJECTED_CSV_FILES, csv_files.get_rejected_files(files))
    return csv_files.parse_files(files, RAW_EXTRACTIONS)


def export_notes_csv(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Export the document notes as CSV files and return the rows read back from the export."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    warehouse = inputs.warehouse()
    export_csv(warehouse, DOCUMENT_NOTES, inputs[DOCUMENT_NOTES])
    return read_export(warehouse, DOCUMENT_NOTES)


def load_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Load the delivered figures and notes, deduplicated by file; return the load counts per delivery."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    deliveries_by_table = {
        RAW_EXTRACTIONS: inputs["incoming_extractions"],
        DOCUMENT_NOTES: inputs["incoming_notes"],
    }
    return load_deliveries(inputs.warehouse(*deliveries_by_table), deliveries_by_table)


def reextraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a full refresh would apply to redelivered files."""
    inputs = Inputs(spark, data_dir)
    return deliveries.reextraction_diff(
        inputs[RAW_EXTRACTIONS], inputs["incoming_extractions"]
    )
