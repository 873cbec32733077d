"""Extraction job: grade the classifier's claims and load the rows and notes into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.operators import records
from figuremill.operators.grading import grade_reports, tier_counts
from figuremill.operators.review import build_review_queue
from figuremill.plans.build import BuildResult, build
from figuremill.plans.export import export_csv
from figuremill.plans.load import append_batch
from figuremill.plans.parallel import run_in_parallel
from figuremill.schemas import DOCUMENT_NOTES, EXTRACTION_COLUMNS, RAW_EXTRACTIONS
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import Warehouse

GRADED = "graded_claims"
SET_ASIDE = "files_set_aside"
TIER_COUNTS = "document_tier_counts"
TO_REVIEW = "claims_to_review"


def get_quarantined_files(documents_df: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Return the files that cannot be graded, with the reason and the raw JSON of any invalid record."""
    status = F.col("status")
    reason = (
        F.when(status.isNull(), "no_record")
        .when(status != records.OK, status)
        .when(F.isnull("has_report"), "no_report")
    )
    reports_df = documents_df.select("source_file", F.lit(True).alias("has_report"))
    return (
        checked_df.join(reports_df, "source_file", "full")
        .select("source_file", reason.alias("reason"), "record_json")
        .filter(F.isnotnull("reason"))
    )


def to_export_rows(graded_df: DataFrame) -> DataFrame:
    """Select the extraction columns, converting empty strings to null to match the CSV export."""
    return graded_df.select(
        *[F.nullif(column, F.lit("")).alias(column) for column in EXTRACTION_COLUMNS]
    )


def extract(
    warehouse: Warehouse, documents_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Grade classifier responses against their documents, then export, load and return the graded claims.

    Each record and report is parsed only once. The exports, raw tables and diagnostic tables (quarantined
    files, tier counts and review queue) are committed atomically.
    """
    checked_df = materialise(
        records.drop_valid_record_json(records.check_records(responses_df))
    )
    matched_df = checked_df.join(documents_df, "source_file", "left_semi")
    with warehouse.transaction():
        graded_df, notes_df, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.replace(GRADED, grade_reports(documents_df, checked_df)),
            lambda: materialise(records.document_notes(matched_df)),
            lambda: warehouse.replace(
                SET_ASIDE, get_quarantined_files(documents_df, checked_df)
            ),
        )
        run_in_parallel(
            warehouse.spark,
            lambda: append_batch(
                warehouse,
                {RAW_EXTRACTIONS: to_export_rows(graded_df), DOCUMENT_NOTES: notes_df},
            ),
            lambda: export_csv(warehouse, RAW_EXTRACTIONS, graded_df),
            lambda: export_csv(warehouse, DOCUMENT_NOTES, notes_df),
            lambda: warehouse.replace(TIER_COUNTS, tier_counts(graded_df)),
            lambda: warehouse.replace(TO_REVIEW, build_review_queue(graded_df)),
        )
    return graded_df


def extract_and_build(
    warehouse: Warehouse,
    documents_df: DataFrame,
    responses_df: DataFrame,
    entity_map: DataFrame,
    metric_dictionary: DataFrame,
) -> BuildResult:
    """Run the full pipeline from reports to the review table. Rerunning on the same reports loads no new rows."""
    extract(warehouse, documents_df, responses_df)
    return build(warehouse, entity_map, metric_dictionary)
