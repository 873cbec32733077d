"""Run an incremental load and build, and append the row counts and check results to history tables."""

import functools
from collections.abc import Mapping
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.operators import quality
from figuremill.plans import build, load
from figuremill.plans.parallel import run_in_parallel
from figuremill.plans.upkeep import FACT, REVIEW
from figuremill.schemas import DOCUMENT_NOTES, RAW_EXTRACTIONS
from figuremill.sources.warehouse import Warehouse

RUN_HISTORY = "run_history"
CHECK_HISTORY = "check_history"

_LAST_RUN = "last_run"
_COUNTED_TABLES = {
    "n_raw_rows": RAW_EXTRACTIONS,
    "n_quarantined": build.QUARANTINE,
    "n_facts": FACT,
    "n_review_rows": REVIEW,
}


def _load_table(warehouse: Warehouse, table: str, rows: DataFrame) -> int:
    append_fn = (
        load.append_history if "loaded_at" in rows.columns else load.append_deliveries
    )
    return append_fn(warehouse, table, rows).count()


def _count_rows(warehouse: Warehouse, table: str) -> int:
    return warehouse.read(table).count() if warehouse.has(table) else 0


def run_and_record(
    warehouse: Warehouse,
    rows: Mapping[str, DataFrame],
    entity_map: DataFrame,
    metric_dictionary: DataFrame,
) -> str:
    """Load the new files in ``rows``, keyed by raw table name, then build, record the run and return its verdict.

    The rows are either deliveries or historical rows with an existing ``loaded_at``. A build that fails its
    quality checks is still recorded, with the row counts of the tables that remain visible to readers.
    """
    spark = warehouse.spark
    with warehouse.transaction():
        load_tasks = [
            functools.partial(_load_table, warehouse, table, df)
            for table, df in rows.items()
        ]
        inserted_counts = dict(
            zip(rows, run_in_parallel(spark, *load_tasks), strict=True)
        )
    with suppress(quality.QualityError):
        build.build(warehouse, entity_map, metric_dictionary)

    result = build.get_last_build_result(warehouse)
    row_counts = run_in_parallel(
        spark,
        *[
            functools.partial(_count_rows, warehouse, table)
            for table in _COUNTED_TABLES.values()
        ]
    )
    run_summary = {
        "n_inserted": inserted_counts.get(RAW_EXTRACTIONS, 0),
        "n_notes_inserted": inserted_counts.get(DOCUMENT_NOTES, 0),
        **dict(zip(_COUNTED_TABLES, row_counts, strict=True)),
        "n_staging_errors": result.checks.count(quality.ERROR)
        - result.binding_checks.count(quality.ERROR),
        "n_other_errors": result.binding_checks.count(quality.ERROR),
        "n_warnings": result.checks.count(quality.WARN),
        "verdict": result.verdict,
    }
    history_entries = {
        RUN_HISTORY: spark.createDataFrame(pa.Table.from_pylist([run_summary])),
        CHECK_HISTORY: warehouse.read(build.CHECK_RESULTS),
    }
    with warehouse.transaction():
        run_no = warehouse.progress[_LAST_RUN] = (
            warehouse.progress.get(_LAST_RUN, 0) + 1
        )
        for table, df in history_entries.items():
            history_rows = df.select(F.lit(run_no).alias("run_no"), "*")
            warehouse.create(table, history_rows.schema)
            warehouse.append(table, history_rows)
    return result.verdict
