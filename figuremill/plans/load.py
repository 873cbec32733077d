"""Idempotent load of delivered rows into the raw tables, deduplicated by source file.

Each raw table has a manifest with one row per loaded file. The manifest is committed with the rows,
so later loads do not need to scan the raw table.
"""

import functools
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from figuremill.functions.periods import seconds_since_epoch, timestamp_ntz_literal
from figuremill.operators.deliveries import new_files, rows_of_files
from figuremill.plans.parallel import run_in_parallel
from figuremill.schemas import RAW_TABLE_COLUMNS, INPUT_TABLES
from figuremill.sources import csv_files
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import Warehouse

REJECTED_CSV_FILES = "rejected_csv_files"


def manifest_table_name(table: str) -> str:
    """Return the name of the manifest that tracks the files loaded into ``table``."""
    return f"{table}_files"


def current_load_timestamp() -> datetime:
    """Return the current UTC time. Merges track batches, not timestamps, so clock skew cannot lose data."""
    return datetime.now(UTC).replace(tzinfo=None)


def _validate_delivery_schema(table: str, deliveries: DataFrame) -> None:
    expected = [(name, "string") for name in RAW_TABLE_COLUMNS[table]] + [
        ("delivered_at", "timestamp_ntz")
    ]
    if sorted(deliveries.dtypes) != sorted(expected):
        raise ValueError(
            f"a delivery for {table} needs the columns {expected}, not {deliveries.dtypes}"
        )


def _build_manifest_entries(rows: DataFrame) -> DataFrame:
    files = rows.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    return files.withColumn("may_continue", F.lit(False))


def _get_or_create_manifest(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the manifest for ``table``, creating the table and backfilling the manifest if missing."""
    warehouse.create(table, INPUT_TABLES[table])
    manifest_table = manifest_table_name(table)
    if not warehouse.has(manifest_table):
        entries = _build_manifest_entries(warehouse.read(table))
        if warehouse.batch_count(table):
            warehouse.replace(manifest_table, entries)
        else:
            warehouse.create(manifest_table, entries.schema)
    return warehouse.read(manifest_table)


def _find_loaded_files(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Filter the manifest to the files in ``rows``, so a small batch does not shuffle the whole manifest."""
    return _get_or_create_manifest(warehouse, table).join(
        rows.select("source_file").distinct(), "source_file", "left_semi"
    )


def _select_files_to_load(
    table: str, deliveries: DataFrame, loaded_files: DataFrame
) -> DataFrame:
    null_error = F.raise_error(
        f"every row delivered for {table} needs a source_file and a stamp"
    )
    files = new_files(deliveries, loaded_files)
    return files.select(
        *[F.coalesce(name, null_error).alias(name) for name in files.columns]
    )


def adopt_raw_table(warehouse: Warehouse, table: str, path: str) -> None:
    """Register the previously loaded data at ``path`` as a new raw table, without copying it."""
    if warehouse.has(table):
        raise ValueError(f"the warehouse already has {table}")
    warehouse.attach(table, path, INPUT_TABLES[table])


def replace_raw_table(
    warehouse: Warehouse, table: str, rows: DataFrame, loaded_at: datetime
) -> None:
    """Overwrite a raw table with ``rows`` as a single batch."""
    with warehouse.transaction():
        warehouse.replace(
            table,
            rows.select(
                *RAW_TABLE_COLUMNS[table],
                timestamp_ntz_literal(loaded_at).alias("loaded_at"),
            ),
        )
        warehouse.forget(manifest_table_name(table))


def append_loaded_rows(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append rows that were accepted and timestamped upstream, without filtering; return the stored rows."""
    with warehouse.transaction():
        warehouse.forget(manifest_table_name(table))
        return warehouse.append(table, rows)


def append_deliveries(
    warehouse: Warehouse, table: str, deliveries: DataFrame, may_continue: bool = False
) -> DataFrame:
    """Append the first delivery of each file not yet in ``table``; return the appended rows.

    All deliveries are processed in one pass and one commit, with the same result as loading them
    sequentially. Set ``may_continue`` for streams, where a delivery can span micro-batches: later rows
    of such a file are accepted if their timestamp matches the one it was loaded with.
    """
    _validate_delivery_schema(table, deliveries)
    with warehouse.transaction():
        loaded_files = _find_loaded_files(warehouse, table, deliveries)
        entries = _select_files_to_load(table, deliveries, loaded_files).withColumn(
            "may_continue", F.lit(may_continue)
        )
        accepted_files = warehouse.append(manifest_table_name(table), entries)
        if may_continue:
            accepted_files = accepted_files.unionByName(
                materialise(loaded_files.filter("may_continue"))
            )
        return warehouse.append(table, rows_of_files(deliveries, accepted_files))


def append_new_files(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append timestamped ``rows`` from files known to be new to ``table``; return the stored rows."""
    with warehouse.transaction():
        _get_or_create_manifest(warehouse, table)
        appended, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append(table, rows),
            lambda: warehouse.append(
                manifest_table_name(table), _build_manifest_entries(rows)
            ),
        )
    return appended


def append_history(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append and return all ``rows`` from files not yet in ``table``, preserving their ``loaded_at``."""
    with warehouse.transaction():
        loaded_files = _find_loaded_files(warehouse, table, rows)
        return append_new_files(
            warehouse, table, rows.join(loaded_files, "source_file", "left_anti")
        )


def replace_files(
    warehouse: Warehouse, table: str, files: DataFrame, rows: DataFrame
) -> DataFrame:
    """Replace all rows for ``files`` in ``table`` with timestamped ``rows``; return the deleted and inserted rows."""
    with warehouse.transaction():
        _get_or_create_manifest(warehouse, table)
        warehouse.delete(manifest_table_name(table), files)
        return warehouse.delete(table, files).unionByName(
            append_new_files(warehouse, table, rows)
        )


def prepare_pending_batches(
    warehouse: Warehouse, table: str, deliveries: DataFrame
) -> list[DataFrame]:
    """Return one batch of timestamped new rows per delivery that adds a file to ``table``, oldest first.

    All deliveries are processed in one pass and partitioned by timestamp, so each batch reads only its own rows.
    """
    _validate_delivery_schema(table, deliveries)
    accepted_files = materialise(
        _select_files_to_load(
            table, deliveries, _find_loaded_files(warehouse, table, deliveries)
        )
    )
    batch_key = (seconds_since_epoch(F.col("loaded_at")) * 10**6).cast("long")
    pending_rows = materialise(
        rows_of_files(deliveries, accepted_files).withColumn("batch", batch_key),
        partition_by="batch",
    )
    batch_ids = sorted(accepted_files.select(batch_key).distinct().collect())
    return [
        pending_rows.filter(F.col("batch") == batch_id).drop("batch")
        for (batch_id,) in batch_ids
    ]


def _load_and_count(
    warehouse: Warehouse, table: str, deliveries: DataFrame
) -> DataFrame:
    """Load one table; return the delivered and inserted counts per delivery, plus the pre-load row count."""
    warehouse.create(table, INPUT_TABLES[table])
    n_before = warehouse.read(table).agg(F.count("*")).scalar()
    appended = append_deliveries(warehouse, table, deliveries)
    inserted_counts = appended.groupBy(F.col("loaded_at").alias("delivered_at")).agg(
        F.count("*").alias("n_inserted"),
        F.count_distinct("source_file").alias("n_new_files"),
    )
    return (
        deliveries.groupBy("delivered_at")
        .agg(F.count("*").alias("n_delivered"))
        .join(inserted_counts, "delivered_at", "left")
        .fillna(0)
        .withColumns({"target_table": F.lit(table), "n_before": n_before})
    )


def load_deliveries(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame]
) -> DataFrame:
    """Load timestamped deliveries, keyed by raw table name, in a single transaction.

    Returns one row per table and delivery, with the inserted, skipped and total row counts.
    """
    load_tasks = [
        functools.partial(_load_and_count, warehouse, table, rows)
        for table, rows in deliveries.items()
    ]
    with warehouse.transaction():
        counts = functools.reduce(
            DataFrame.union, run_in_parallel(warehouse.spark, *load_tasks)
        )
    cumulative_inserted = F.sum("n_inserted").over(
        Window.partitionBy("target_table").orderBy("delivered_at")
    )
    return counts.select(
        "target_table",
        "delivered_at",
        "n_inserted",
        (F.col("n_delivered") - F.col("n_inserted")).alias("n_skipped"),
        "n_new_files",
        (F.col("n_before") + cumulative_inserted).alias("n_total"),
    )


def _with_delivery_timestamp(rows: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    delivered_at = timestamp_ntz_literal(current_load_timestamp())
    return {
        table: df.withColumn("delivered_at", delivered_at) for table, df in rows.items()
    }


def load_batch(warehouse: Warehouse, rows: Mapping[str, DataFrame]) -> DataFrame:
    """Add a shared current timestamp to ``rows``, keyed by raw table name, and load them; return the load counts."""
    return load_deliveries(warehouse, _with_delivery_timestamp(rows))


def append_batch(warehouse: Warehouse, rows: Mapping[str, DataFrame]) -> None:
    """Load rows like :func:`load_batch`, without computing the load counts."""
    load_tasks = [
        functools.partial(append_deliveries, warehouse, *item)
        for item in _with_delivery_timestamp(rows).items()
    ]
    with warehouse.transaction():
        run_in_parallel(warehouse.spark, *load_tasks)


def read_csv_deliveries(warehouse: Warehouse, files: DataFrame) -> dict[str, DataFrame]:
    """Return the rows of valid CSV files, keyed by raw table name, and record rejected files in the warehouse."""

    def parse_table(table: str) -> DataFrame:
        return materialise(csv_files.parse_files(files, table).drop("file_name"))

    *parsed_tables, _ = run_in_parallel(
        warehouse.spark,
        *[functools.partial(parse_table, table) for table in RAW_TABLE_COLUMNS],
        lambda: warehouse.replace(
            REJECTED_CSV_FILES, csv_files.get_rejected_files(files)
        ),
    )
    return dict(zip(RAW_TABLE_COLUMNS, parsed_tables, strict=True))
