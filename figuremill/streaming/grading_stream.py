"""Grade each report as soon as both the report and its classifier response have arrived.

They can arrive in either order with unbounded delay, so a stream-stream join could never evict state and
would retain every report indefinitely. Instead, only the unmatched side is stored, and it is deleted once
its match arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from figuremill.functions.filenames import is_report
from figuremill.operators import records
from figuremill.operators.grading import grade_reports
from figuremill.operators.harvest import scan_documents
from figuremill.plans.parallel import run_in_parallel
from figuremill.schemas import schema
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import TableLayout, Warehouse
from figuremill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox,
    start_stream,
)

STREAMED_CLAIMS = "streamed_claims"
GRADED_FILES = "graded_files"
WAITING = "awaiting_partner"
INVALID_RECORDS = "invalid_records"


def _union_input_streams(
    spark: SparkSession, report_dir: str, record_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Union the report and record streams. Each row has either a ``report_text`` or a record ``status``."""
    documents_df = scan_documents(
        read_inbox(spark, report_dir, "report_files", trigger)
    )
    validated_df = records.check_records(
        read_inbox(spark, record_dir, "extraction_records", trigger)
    )
    return documents_df.unionByName(
        records.drop_valid_record_json(validated_df), allowMissingColumns=True
    )


def _grade_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    is_document = F.isnotnull("report_text")
    is_response = F.isnotnull("record")
    incoming_df = materialise(batch_df)
    graded_df = warehouse.read(GRADED_FILES).join(
        incoming_df, "source_file", "left_semi"
    )
    eligible_df = incoming_df.filter(
        is_report("source_file") & (is_document | is_response)
    ).join(graded_df, "source_file", "left_anti")
    quarters = warehouse.quarters_of(WAITING, incoming_df)
    pending_df = warehouse.read_quarters(WAITING, quarters).join(
        incoming_df, "source_file", "left_semi"
    )
    candidates_df = eligible_df.unionByName(pending_df).withColumn("side", is_document)
    # Deduplicate reports and responses that were delivered more than once.
    deduped_df = materialise(
        candidates_df.dropDuplicates(["source_file", "side"]).drop("side")
    )
    documents_df = deduped_df.filter(is_document)
    responses_df = deduped_df.filter(is_response)
    matched_df = documents_df.join(responses_df, "source_file", "left_semi")
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.append(
            STREAMED_CLAIMS, grade_reports(matched_df, responses_df)
        ),
        lambda: warehouse.append(GRADED_FILES, matched_df.select("source_file")),
        lambda: warehouse.upsert(
            WAITING,
            quarters,
            incoming_df,
            deduped_df.join(matched_df, "source_file", "left_anti"),
        ),
        lambda: warehouse.append(
            INVALID_RECORDS, records.get_invalid_records(incoming_df)
        ),
    )


def start_grading(
    warehouse: Warehouse,
    report_dir: str,
    record_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends each file's graded claims once and quarantines invalid records."""
    stream_df = _union_input_streams(warehouse.spark, report_dir, record_dir, trigger)
    if not warehouse.has(STREAMED_CLAIMS):
        with warehouse.transaction():
            warehouse.create(
                WAITING,
                stream_df.schema,
                TableLayout(["source_file"], dated_by="source_file"),
            )
            empty_df = warehouse.read(WAITING)
            warehouse.create(STREAMED_CLAIMS, grade_reports(empty_df, empty_df).schema)
            warehouse.create(
                INVALID_RECORDS, records.get_invalid_records(empty_df).schema
            )
            warehouse.create(GRADED_FILES, schema("source_file"))
    return start_stream(
        warehouse,
        "grading",
        stream_df,
        lambda batch_df: _grade_batch(warehouse, batch_df),
        trigger,
    )
