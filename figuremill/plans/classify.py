"""Classification job: request an extraction record from the language model for each unprocessed document."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from figuremill.functions.periods import timestamp_ntz_literal
from figuremill.operators import records
from figuremill.operators.classifier import extract_records_with_model
from figuremill.plans.load import current_load_timestamp
from figuremill.schemas import schema
from figuremill.sources.model_client import Client, RateLimits
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import Warehouse

RECORDS = "extraction_records"
FAILED_CALLS = "failed_classifications"

# Model calls are slow and costly. This caps the calls repeated per task after executor loss or a job restart.
CALLS_PER_TASK = 1000

_VERSION_KEY = ["source_file", "text_hash"]


def _store_answers(
    warehouse: Warehouse, responses_df: DataFrame, batch_df: DataFrame
) -> None:
    checked_df = materialise(records.check_records(responses_df).drop("record")).join(
        batch_df.select(*_VERSION_KEY), "source_file"
    )
    is_valid = F.col("status") == records.OK
    valid_df = checked_df.filter(is_valid).select(
        *_VERSION_KEY,
        "record_json",
        timestamp_ntz_literal(current_load_timestamp()).alias("extracted_at")
    )
    failed_df = checked_df.filter(~is_valid).select(
        "source_file", F.coalesce("error", "status").alias("reason"), "record_json"
    )
    with warehouse.transaction():
        warehouse.append(RECORDS, valid_df)
        warehouse.append(FAILED_CALLS, failed_df)


def classify_new_reports(
    warehouse: Warehouse,
    documents_df: DataFrame,
    client_factory: Callable[[], Client],
    rate_limits: RateLimits,
    calls_per_task: int = CALLS_PER_TASK,
) -> DataFrame:
    """Classify documents that have no valid stored record, and return the records for all input documents.

    Records are keyed by file name and text hash, so a corrected report is reclassified. Results are committed
    in batches. Failed calls and invalid responses are logged to a separate table, and their documents are
    retried on the next run.
    """
    documents_df = documents_df.withColumn("text_hash", F.sha2("report_text", 256))
    with warehouse.transaction():
        warehouse.create(
            RECORDS,
            schema(*_VERSION_KEY, "record_json", extracted_at=TimestampNTZType()),
        )
        warehouse.create(FAILED_CALLS, schema("source_file", "reason", "record_json"))
    pending_df = documents_df.join(warehouse.read(RECORDS), _VERSION_KEY, "left_anti")
    n_batches = math.ceil(
        pending_df.count() / (rate_limits.parallel_calls * calls_per_task)
    )
    if n_batches:
        batch_col = F.pmod(F.xxhash64("source_file"), n_batches).alias("portion")
        partitioned_df = materialise(
            pending_df.select(*_VERSION_KEY, "report_text", batch_col),
            partition_by="portion",
        )
        for batch_id in range(n_batches):
            batch_df = partitioned_df.filter(F.col("portion") == batch_id)
            _store_answers(
                warehouse,
                extract_records_with_model(batch_df, client_factory, rate_limits),
                batch_df,
            )
    return (
        warehouse.read(RECORDS)
        .join(documents_df, _VERSION_KEY, "left_semi")
        .drop("text_hash")
    )
