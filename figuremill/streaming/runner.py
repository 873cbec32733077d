"""Shared streaming utilities: a file source with an explicit schema, and exactly-once micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from figuremill.schemas import INPUT_TABLES
from figuremill.sources.scratch import short_lived_scratch
from figuremill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an ``interval``, the query processes the available files and stops, which suits a scheduled job.
    ``max_files`` limits the files per micro-batch; a larger backlog is split across several batches.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_inbox(
    spark: SparkSession, input_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the schema of the input table ``table``."""
    reader = spark.readStream.schema(INPUT_TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if trigger_config.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    return reader.parquet(input_dir)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, applying each micro-batch to the warehouse exactly once.

    Spark replays a batch if the query stops after processing it but before checkpointing it. The batch ID
    is therefore committed in the same transaction as its changes, and an already committed batch is skipped.
    """
    progress_key = f"last_batch:{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.progress.get(progress_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of the stream {name} is older than the warehouse"
            )
        if batch_id == last_batch_id:
            # Spark may not have persisted its state for this batch, and only does so when the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(warehouse.spark), warehouse.transaction():
            process_batch(batch_df)
            warehouse.progress[progress_key] = batch_id

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.location(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )
