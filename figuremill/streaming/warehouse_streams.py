"""Streaming queries that incrementally update the raw, fact and review tables from incoming files.

There is no watermark, because a document of any age may revise a quarter. State is stored in warehouse
tables, where it is aggregated before each shuffle, rather than in per-key streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from figuremill.plans.build import quarantine_invalid_rows
from figuremill.plans.load import append_deliveries, append_loaded_rows
from figuremill.plans.parallel import run_in_parallel
from figuremill.plans.upkeep import update_fact, update_fact_and_review
from figuremill.schemas import RAW_EXTRACTIONS
from figuremill.sources.warehouse import Warehouse
from figuremill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox,
    start_stream,
)


def _load_micro_batch(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    return append_deliveries(warehouse, RAW_EXTRACTIONS, batch_df, may_continue=True)


def start_load(
    warehouse: Warehouse, input_dir: str, trigger_config: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append only the first delivery of each file to the raw table. Deliveries must arrive in chronological order."""
    deliveries_df = read_inbox(
        warehouse.spark, input_dir, "incoming_extractions", trigger_config
    )
    return start_stream(
        warehouse,
        "load",
        deliveries_df,
        lambda batch_df: _load_micro_batch(warehouse, batch_df),
        trigger_config,
    )


def start_fact_updates(
    warehouse: Warehouse,
    input_dir: str,
    entity_map: DataFrame,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge loaded rows into the fact table and quarantine invalid ones. Rows may arrive out of order."""
    update_fact(warehouse, entity_map)

    def process_batch(batch_df: DataFrame) -> None:
        appended_df = append_loaded_rows(warehouse, RAW_EXTRACTIONS, batch_df)
        run_in_parallel(
            warehouse.spark,
            lambda: update_fact(warehouse, entity_map),
            lambda: quarantine_invalid_rows(warehouse, appended_df),
        )

    return start_stream(
        warehouse,
        "fact",
        read_inbox(warehouse.spark, input_dir, RAW_EXTRACTIONS, trigger_config),
        process_batch,
        trigger_config,
    )


def start_review_updates(
    warehouse: Warehouse,
    input_dir: str,
    entity_map: DataFrame,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream deliveries into the raw, fact and review tables, updating all three in one commit per batch."""
    update_fact_and_review(warehouse, entity_map)

    def process_batch(batch_df: DataFrame) -> None:
        appended_df = _load_micro_batch(warehouse, batch_df)
        run_in_parallel(
            warehouse.spark,
            lambda: update_fact_and_review(warehouse, entity_map),
            lambda: quarantine_invalid_rows(warehouse, appended_df),
        )

    deliveries_df = read_inbox(
        warehouse.spark, input_dir, "incoming_extractions", trigger_config
    )
    return start_stream(
        warehouse, "review", deliveries_df, process_batch, trigger_config
    )
