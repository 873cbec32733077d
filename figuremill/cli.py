"""Command-line interface. Each command runs a sequence of steps against one warehouse."""

import argparse
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators.classifier import extract_records_with_aliases
from figuremill.operators.grading import tier_count_aggregates
from figuremill.operators.harvest import scan_documents
from figuremill.operators.quality import QualityError
from figuremill.operators.review import get_review_page
from figuremill.plans import build, corrections, load
from figuremill.plans.classify import classify_new_reports
from figuremill.plans.decode import (
    DOWNGRADED_FIGURES,
    UNREADABLE_FILES,
    audit_archive,
    decode_reports,
)
from figuremill.plans.export import export_folder
from figuremill.plans.extract import SET_ASIDE, TO_REVIEW, extract
from figuremill.plans.upkeep import REVIEW, has_fact
from figuremill.schemas import RAW_TABLE_COLUMNS, INPUT_TABLES, RAW_EXTRACTIONS
from figuremill.session import start_session
from figuremill.sources import report_folder
from figuremill.sources.csv_files import read_csv, read_csv_texts
from figuremill.sources.model_client import RateLimits
from figuremill.sources.warehouse import Warehouse


def _show(title: str, df: DataFrame, limit: int) -> None:
    """Print the first ``limit`` rows, sorted by all columns for deterministic output."""
    if not df.isEmpty():
        print(title)
        df.orderBy(*df.columns).show(limit, truncate=False)


def _read_lookup(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> DataFrame:
    return read_csv(spark, getattr(options, name), INPUT_TABLES[name])


def _read_build_lookups(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    return [
        _read_lookup(spark, options, name)
        for name in ("entity_map", "metric_dictionary")
    ]


def _read_documents(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.texts:
        return scan_documents(
            report_folder.read_text_reports(warehouse.spark, options.texts)
        )
    reports_df = decode_reports(
        warehouse, report_folder.read_pdf_files(warehouse.spark, options.pdfs)
    )
    _show("Unreadable files", warehouse.read(UNREADABLE_FILES), options.limit)
    return scan_documents(reports_df.dropna(subset="pages"))


def _classify_documents(
    warehouse: Warehouse, options: argparse.Namespace, documents_df: DataFrame
) -> DataFrame:
    if options.records:
        return report_folder.read_record_files(warehouse.spark, options.records)
    if options.model:
        limits = RateLimits(
            requests_per_minute=options.requests_per_minute,
            parallel_calls=options.parallel_calls,
        )
        return classify_new_reports(
            warehouse, documents_df, pkgutil.resolve_name(options.model), limits
        )
    return extract_records_with_aliases(
        documents_df, _read_lookup(warehouse.spark, options, "label_aliases")
    )


def _read_exported_tables(
    warehouse: Warehouse, options: argparse.Namespace
) -> dict[str, DataFrame]:
    tables = load.read_csv_deliveries(
        warehouse, read_csv_texts(warehouse.spark, *options.csv)
    )
    _show("Rejected files", warehouse.read(load.REJECTED_CSV_FILES), options.limit)
    return tables


def _extract(warehouse: Warehouse, options: argparse.Namespace) -> None:
    documents_df = _read_documents(warehouse, options)
    graded_df = extract(
        warehouse, documents_df, _classify_documents(warehouse, options, documents_df)
    )
    _show("Claims by tier", graded_df.agg(*tier_count_aggregates()), options.limit)
    _show(
        "Files set aside", warehouse.read(SET_ASIDE).drop("record_json"), options.limit
    )
    _show("Claims to review", warehouse.read(TO_REVIEW), options.limit)
    for table in RAW_TABLE_COLUMNS:
        print(f"{table} exported to {export_folder(warehouse, table)}")


def _correct(warehouse: Warehouse, options: argparse.Namespace) -> None:
    documents_df, (entity_map_df, _) = _read_documents(
        warehouse, options
    ), _read_build_lookups(warehouse.spark, options)
    changes_df = corrections.apply_corrections(
        warehouse,
        documents_df,
        _classify_documents(warehouse, options, documents_df),
        entity_map_df,
    )
    _show("Changed figures", changes_df, options.limit)
    _show(
        "Corrections set aside",
        warehouse.read(corrections.SET_ASIDE).drop("record_json"),
        options.limit,
    )
    _show("Corrections to review", warehouse.read(corrections.TO_REVIEW), options.limit)


def _audit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    files_df = report_folder.read_pdf_files(warehouse.spark, options.pdfs)
    audited_df = audit_archive(warehouse, files_df, warehouse.read(RAW_EXTRACTIONS))
    _show("Figures by outcome", audited_df.groupBy("outcome").count(), options.limit)
    _show("Unreadable files", warehouse.read(UNREADABLE_FILES), options.limit)
    _show("Downgraded figures", warehouse.read(DOWNGRADED_FIGURES), options.limit)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _show(
        "Loaded",
        load.load_batch(warehouse, _read_exported_tables(warehouse, options)),
        options.limit,
    )


def _print_check_results(result: build.BuildResult) -> None:
    if not result.passed:
        raise QualityError(str(result))
    print("Checks", result)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _print_check_results(
        build.build(warehouse, *_read_build_lookups(warehouse.spark, options))
    )


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    tables = _read_exported_tables(warehouse, options)
    _print_check_results(
        build.full_refresh(
            warehouse, tables, *_read_build_lookups(warehouse.spark, options)
        )
    )


def _show_review(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _show(
        "Review table",
        get_review_page(warehouse.read(REVIEW), options.limit),
        options.limit,
    )


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    build.register_tables(warehouse)
    if has_fact(warehouse):
        build.register_views(warehouse)
    warehouse.spark.sql(options.statement).show(options.limit, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_args, report_args, archive_args, csv_args, lookup_args, sql_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common_args.add_argument(
        "--warehouse", required=True, help="folder of the warehouse; created if missing"
    )
    common_args.add_argument(
        "--limit", type=int, default=40, help="rows to print of each table"
    )

    input_group = report_args.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--pdfs", help="folder of PDF reports")
    input_group.add_argument("--texts", help="folder of reports as text files")
    classifier_group = report_args.add_mutually_exclusive_group(required=True)
    classifier_group.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="function that connects to a language model",
    )
    classifier_group.add_argument(
        "--records", help="folder of the classifier's answers, one JSON file per report"
    )
    classifier_group.add_argument(
        "--label-aliases",
        help="CSV file of label wordings, to classify without a model",
    )
    report_args.add_argument(
        "--requests-per-minute", type=float, default=RateLimits.requests_per_minute
    )
    report_args.add_argument(
        "--parallel-calls", type=int, default=RateLimits.parallel_calls
    )

    archive_args.add_argument(
        "--pdfs", required=True, help="folder of archived PDF reports"
    )
    csv_args.add_argument(
        "--csv", required=True, nargs="+", help="folders of exported CSV files"
    )
    lookup_args.add_argument(
        "--entity-map", required=True, help="CSV file of approved company names"
    )
    lookup_args.add_argument(
        "--metric-dictionary", required=True, help="CSV file of metrics and their units"
    )
    sql_args.add_argument("statement", help="a Spark SQL query")

    parser = argparse.ArgumentParser(prog="figuremill")
    subparsers = parser.add_subparsers(required=True)
    for name, help_text, parent_parsers, steps in (
        (
            "extract",
            "grade the reports' figures, export and load them",
            [report_args],
            [_extract],
        ),
        ("load", "append new files from exported CSV files", [csv_args], [_load]),
        (
            "build",
            "update and check fact, dimensions and review table",
            [lookup_args],
            [_build],
        ),
        ("run", "extract, then build", [report_args, lookup_args], [_extract, _build]),
        (
            "review",
            "load, build and print the review table",
            [csv_args, lookup_args],
            [_load, _build, _show_review],
        ),
        (
            "correct",
            "replace loaded reports that were corrected, then build",
            [report_args, lookup_args],
            [_correct, _build],
        ),
        (
            "audit",
            "grade loaded figures again from their archived PDF files",
            [archive_args],
            [_audit],
        ),
        (
            "rebuild",
            "replace the raw tables from CSV files and build anew",
            [csv_args, lookup_args],
            [_rebuild],
        ),
        ("sql", "query the warehouse's tables and views", [sql_args], [_query]),
    ):
        subparsers.add_parser(
            name, help=help_text, parents=[common_args, *parent_parsers]
        ).set_defaults(steps=steps)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a build fails its data quality checks."""
    options = _build_parser().parse_args(argv)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or start_session(), options.warehouse
    )
    try:
        for step in options.steps:
            step(warehouse, options)
    except QualityError as error:
        print("Checks", error, file=sys.stderr)
        return 1
    return 0
