"""Tests that streaming output matches batch output regardless of micro-batch boundaries, restarts and replays."""

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from figuremill.operators.fact import FACT_COLUMNS
from figuremill.plans.build import QUARANTINE
from figuremill.queries.inputs import Inputs
from figuremill.queries.sql import statement
from figuremill.schemas import RAW_EXTRACTIONS
from figuremill.sources.filesystem import FileSystem
from figuremill.sources.warehouse import Warehouse
from figuremill.streaming import grading_stream, monitors, warehouse_streams
from figuremill.streaming.runner import TriggerConfig
from tests.support import assert_same_rows, run_sql, read_table_rows, write_table


class Trial:
    """Test harness that streams tables in three batches and injects a crash right after the second is committed."""

    def __init__(self, spark, data_dir, work_dir, monkeypatch):
        self.inputs = Inputs(spark, data_dir)
        self.folder = work_dir
        self.monkeypatch = monkeypatch

    def inbox(self, table):
        return str(self.folder / table)

    def in_time_order(self, table):
        return sorted(
            read_table_rows(self.inputs.data_dir, table),
            key=lambda row: (row[-1], str(row[1:])),
        )

    def shuffled(self, table):
        rows = read_table_rows(self.inputs.data_dir, table)
        random.Random(table).shuffle(rows)
        return rows

    def run(self, warehouse, start_stream, **rows_by_table):
        for batch_no in range(3):
            for table, rows in rows_by_table.items():
                write_table(
                    self.folder / table / f"{batch_no}.parquet",
                    table,
                    rows[batch_no * len(rows) // 3 : (batch_no + 1) * len(rows) // 3],
                )
            if batch_no == 1:
                self._crash_after_commit(
                    lambda: start_stream(Warehouse(warehouse.spark, warehouse.root))
                )
            start_stream(Warehouse(warehouse.spark, warehouse.root)).awaitTermination()
        return Warehouse(warehouse.spark, warehouse.root)

    def _crash_after_commit(self, start_stream):
        original_publish = FileSystem.publish_text

        def publish_and_crash(*args):
            original_publish(*args)
            raise InterruptedError("stopped on purpose")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(FileSystem, "publish_text", publish_and_crash)
            start_stream().awaitTermination()

    def assert_equal(self, actual_df, query_name, **options):
        assert_same_rows(
            actual_df,
            run_sql(self.inputs.data_dir, statement(query_name, **options))[1],
        )


@pytest.fixture
def trial(spark, awkward_dir, tmp_path, monkeypatch):
    return Trial(spark, awkward_dir, tmp_path, monkeypatch)


def test_load_keeps_all_file_rows_when_delivery_spans_micro_batches(trial):
    result_warehouse = trial.run(
        trial.inputs.warehouse(RAW_EXTRACTIONS),
        lambda warehouse: warehouse_streams.start_load(
            warehouse, trial.inbox("incoming_extractions")
        ),
        incoming_extractions=trial.in_time_order("incoming_extractions"),
    )
    trial.assert_equal(result_warehouse.read(RAW_EXTRACTIONS), "rows_after_load")


def test_reports_and_records_join_regardless_of_arrival_order(trial):
    input_dirs = trial.inbox("report_files"), trial.inbox("extraction_records")
    reports = trial.shuffled("report_files")
    result_warehouse = trial.run(
        trial.inputs.warehouse(),
        lambda warehouse: grading_stream.start_grading(warehouse, *input_dirs),
        report_files=reports + reports[:10],
        extraction_records=trial.shuffled("extraction_records"),
    )
    trial.assert_equal(
        result_warehouse.read(grading_stream.STREAMED_CLAIMS), "extract_reports"
    )

    statuses = [
        row[:2]
        for row in run_sql(trial.inputs.data_dir, statement("validate_records"))[1]
    ]
    invalid_df = result_warehouse.read(grading_stream.INVALID_RECORDS).drop(
        "record_json"
    )
    assert_same_rows(invalid_df, [row for row in statuses if row[1] != "ok"])
    unmatched_files = {name for name, status in statuses if status == "ok"} ^ {
        row[0] for row in reports
    }
    pending_df = result_warehouse.read(grading_stream.WAITING).select("source_file")
    assert_same_rows(
        pending_df, [(name,) for name in unmatched_files if name.endswith(".pdf")]
    )


def test_weekly_counts_include_late_rows_without_double_counting(trial):
    result_warehouse = trial.run(
        trial.inputs.warehouse(),
        lambda warehouse: monitors.start_tier_counts(
            warehouse, trial.inbox(RAW_EXTRACTIONS)
        ),
        raw_extractions=trial.shuffled(RAW_EXTRACTIONS),
    )
    trial.assert_equal(
        result_warehouse.read(monitors.WEEKLY_TIERS), "weekly_tier_counts"
    )


@pytest.mark.parametrize("order", [Trial.in_time_order, Trial.shuffled])
def test_emits_one_alert_per_conflict_at_first_load(trial, order):
    entity_map_df = trial.inputs["entity_map"]
    result_warehouse = trial.run(
        trial.inputs.warehouse(),
        lambda warehouse: monitors.start_conflict_alerts(
            warehouse, trial.inbox(RAW_EXTRACTIONS), entity_map_df
        ),
        raw_extractions=order(trial, RAW_EXTRACTIONS),
    )
    trial.assert_equal(result_warehouse.read(monitors.ALERTS), "conflict_alerts")


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(trial):
    write_table(
        trial.folder / RAW_EXTRACTIONS / "all.parquet",
        RAW_EXTRACTIONS,
        trial.shuffled(RAW_EXTRACTIONS),
    )
    warehouse = trial.inputs.warehouse()
    with warehouse.transaction():
        warehouse.progress["last_batch:tier_counts"] = 5
    with pytest.raises(StreamingQueryException, match="older than the warehouse"):
        monitors.start_tier_counts(
            warehouse, trial.inbox(RAW_EXTRACTIONS)
        ).awaitTermination()


def test_running_stream_processes_backlog_in_bounded_micro_batches(trial):
    for i, rows in enumerate(itertools.batched(trial.shuffled(RAW_EXTRACTIONS), 1000)):
        write_table(
            trial.folder / RAW_EXTRACTIONS / f"{i}.parquet", RAW_EXTRACTIONS, rows
        )
    warehouse = trial.inputs.warehouse()
    query = monitors.start_tier_counts(
        warehouse, trial.inbox(RAW_EXTRACTIONS), TriggerConfig("0 seconds", max_files=1)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert max(progress.numInputRows for progress in query.recentProgress) == 1000
    trial.assert_equal(warehouse.read(monitors.WEEKLY_TIERS), "weekly_tier_counts")
