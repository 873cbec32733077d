"""Atomic CSV exports: readers see the previous export until the new one is complete."""

from pyspark.sql import DataFrame

from figuremill.schemas import RAW_TABLE_COLUMNS, schema
from figuremill.sources.csv_files import read_csv, write_csv
from figuremill.sources.warehouse import Warehouse


def export_csv(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Write ``df`` as the CSV export for the raw table ``table``, replacing the previous export."""
    export_dir = warehouse.new_folder(f"exports/{table}")
    write_csv(df.select(*RAW_TABLE_COLUMNS[table]), warehouse.location(export_dir))
    with warehouse.transaction():
        warehouse.progress[f"export:{table}"] = export_dir


def export_folder(warehouse: Warehouse, table: str) -> str:
    """Return the path to the current export of ``table``."""
    return warehouse.location(warehouse.progress[f"export:{table}"])


def read_export(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current export of ``table``."""
    return read_csv(
        warehouse.spark,
        export_folder(warehouse, table),
        schema(*RAW_TABLE_COLUMNS[table]),
    )
