"""Streaming entry points that replay entire input tables.

Each table is replayed in several batches. The stream is stopped after each batch and restarted from its
checkpoint. The result is the stored table after the final batch.
"""

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators.fact import FACT_COLUMNS
from figuremill.plans.upkeep import FACT, REVIEW
from figuremill.queries.inputs import Inputs
from figuremill.schemas import RAW_EXTRACTIONS
from figuremill.streaming import grading_stream, monitors, warehouse_streams
from figuremill.streaming.replay import Replay, run_replays


def stream_load_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries as a stream, deduplicated by file; return the appended rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(RAW_EXTRACTIONS)
    initial_batch_count = warehouse.batch_count(RAW_EXTRACTIONS)
    replay = Replay(inputs["incoming_extractions"], "delivered_at")
    run_replays(lambda: warehouse_streams.start_load(warehouse, replay.inbox), replay)
    return warehouse.read(RAW_EXTRACTIONS, skip_batches=initial_batch_count)


def stream_fact_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table from a stream of raw extractions; return the stored table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay = Replay(inputs[RAW_EXTRACTIONS], "loaded_at")
    run_replays(
        lambda: warehouse_streams.start_fact_updates(
            warehouse, replay.inbox, inputs["entity_map"]
        ),
        replay,
    )
    return warehouse.read(FACT).select(*FACT_COLUMNS)


def stream_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the review table from a stream of deliveries; return the stored table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(RAW_EXTRACTIONS)
    replay = Replay(inputs["incoming_extractions"], "delivered_at")
    run_replays(
        lambda: warehouse_streams.start_review_updates(
            warehouse, replay.inbox, inputs["entity_map"]
        ),
        replay,
    )
    return warehouse.read(REVIEW)


def stream_extract_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade claims from streams of reports and classifier records; return the stored claims."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    report_replay = Replay(inputs.report_files(), "received_at")
    record_replay = Replay(inputs.answers(), "extracted_at")
    run_replays(
        lambda: grading_stream.start_grading(
            warehouse, report_replay.inbox, record_replay.inbox
        ),
        report_replay,
        record_replay,
    )
    return warehouse.read(grading_stream.STREAMED_CLAIMS)


def stream_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded figures by week and verification tier as they arrive; return the stored counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay = Replay(
        inputs[RAW_EXTRACTIONS].select("verification", "loaded_at"), "loaded_at"
    )
    run_replays(lambda: monitors.start_tier_counts(warehouse, replay.inbox), replay)
    return warehouse.read(monitors.WEEKLY_TIERS)


def stream_conflict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a load introduces a cross-source conflict for a figure; return the stored alerts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    replay = Replay(inputs[RAW_EXTRACTIONS], "loaded_at")
    run_replays(
        lambda: monitors.start_conflict_alerts(
            warehouse, replay.inbox, inputs["entity_map"]
        ),
        replay,
    )
    return warehouse.read(monitors.ALERTS)
