"""Access to the input tables and the derived DataFrames shared by most entry points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators.fact import build_snapshot_fact
from figuremill.operators.harvest import extract_pairs, scan_documents
from figuremill.operators.observations import (
    get_observations_by_name_prefix,
    stage_observations,
    parse_observations,
)
from figuremill.operators.records import check_records
from figuremill.operators.trends import comparable_facts
from figuremill.plans.load import adopt_raw_table
from figuremill.sources.scratch import scratch_path
from figuremill.sources.tables import read_repartitioned, read_table, table_path
from figuremill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Provides the tables in ``data_dir`` by name, and the warehouse that results are written to."""

    spark: SparkSession
    data_dir: str
    warehouse_folder: str | None = None

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def report_files(self) -> DataFrame:
        return read_repartitioned(self.spark, self.data_dir, "report_files")

    def documents(self, *extra_columns: str) -> DataFrame:
        return scan_documents(self.report_files(), *extra_columns)

    def pairs(self) -> DataFrame:
        return extract_pairs(self.documents())

    def answers(self) -> DataFrame:
        return read_repartitioned(self.spark, self.data_dir, "extraction_records")

    def checked_records(self) -> DataFrame:
        return check_records(self.answers())

    def report_pdfs(self) -> DataFrame:
        return read_repartitioned(self.spark, self.data_dir, "report_pdfs")

    def csv_files(self) -> DataFrame:
        return read_repartitioned(self.spark, self.data_dir, "csv_files")

    def typed(self) -> DataFrame:
        return parse_observations(self["raw_extractions"], self["entity_map"])

    def observations(self) -> DataFrame:
        return stage_observations(self.typed())

    def observations_named(self, name_prefix: str) -> DataFrame:
        return get_observations_by_name_prefix(
            self["raw_extractions"], self["entity_map"], name_prefix
        )

    def fact(self, *detail_columns: str) -> DataFrame:
        """Build the fact table with only the requested detail columns, to avoid shuffling the others."""
        return build_snapshot_fact(self.observations(), detail_columns)

    def comparable_facts(self, *detail_columns: str) -> DataFrame:
        return comparable_facts(self.fact(*detail_columns), self["metric_dictionary"])

    def warehouse(self, *raw_tables: str) -> Warehouse:
        """Return the warehouse, registering any missing ``raw_tables`` from the input directory.

        Without a ``warehouse_folder``, create a temporary warehouse in scratch space for the session's lifetime.
        """
        warehouse = Warehouse(
            self.spark, self.warehouse_folder or scratch_path(self.spark, "warehouse")
        )
        with warehouse.transaction():
            for name in raw_tables:
                if not warehouse.has(name):
                    adopt_raw_table(warehouse, name, table_path(self.data_dir, name))
        return warehouse
