"""Apply corrected versions of previously loaded reports without a full refresh."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.functions.periods import timestamp_ntz_literal
from figuremill.operators import records
from figuremill.operators.deliveries import differing_rows
from figuremill.operators.grading import CLAIM_KEY, grade_reports
from figuremill.plans import upkeep
from figuremill.plans.extract import to_export_rows, get_quarantined_files
from figuremill.plans.load import current_load_timestamp, replace_files
from figuremill.plans.parallel import run_in_parallel
from figuremill.schemas import DOCUMENT_NOTES, INPUT_TABLES, RAW_EXTRACTIONS
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import Warehouse
from figuremill.vocabulary import PAIR

SET_ASIDE = "corrections_set_aside"
TO_REVIEW = "corrections_to_review"


def _find_changed_files(
    warehouse: Warehouse, files_df: DataFrame, updates: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the files in ``files_df`` whose stored rows differ from ``updates`` in any raw table."""
    diff_dfs = [
        differing_rows(
            warehouse.read(table).join(files_df, "source_file", "left_semi"), new_df
        ).select("source_file")
        for table, new_df in updates.items()
    ]
    return functools.reduce(DataFrame.union, diff_dfs).distinct()


def _write_quarantined_files(warehouse: Warehouse, quarantined_df: DataFrame) -> None:
    if (
        not warehouse.has(SET_ASIDE)
        or not differing_rows(warehouse.read(SET_ASIDE), quarantined_df).isEmpty()
    ):
        warehouse.replace(SET_ASIDE, quarantined_df)


def apply_corrections(
    warehouse: Warehouse,
    documents_df: DataFrame,
    responses_df: DataFrame,
    entity_map: DataFrame,
) -> DataFrame:
    """Replace the figures and notes of loaded files with corrected versions and return the fact table changes.

    Documents with new file names are left to the extraction job. Documents without a valid record are
    quarantined and keep their existing rows. The raw, fact and review tables and the review queue for inserted
    rows are updated atomically. Reapplying a correction is a no-op. ``entity_map`` is used only if the
    warehouse has no fact table yet.
    """
    upkeep.update_fact_and_review(warehouse, entity_map)
    warehouse.create(DOCUMENT_NOTES, INPUT_TABLES[DOCUMENT_NOTES])
    loaded_files_df = materialise(
        warehouse.read(RAW_EXTRACTIONS).select("source_file").distinct()
    )
    reports_df = materialise(
        documents_df.join(loaded_files_df, "source_file", "left_semi")
    )
    checked_df = materialise(
        records.drop_valid_record_json(
            records.check_records(
                responses_df.join(reports_df, "source_file", "left_semi")
            )
        )
    )
    graded_df = materialise(grade_reports(reports_df, checked_df))
    updates = {
        RAW_EXTRACTIONS: to_export_rows(graded_df),
        DOCUMENT_NOTES: records.document_notes(checked_df),
    }
    changed_files_df = materialise(
        _find_changed_files(
            warehouse, checked_df.filter(F.col("status") == records.OK), updates
        )
    )
    loaded_at = timestamp_ntz_literal(current_load_timestamp())

    def replace_changed_files(table: str) -> DataFrame:
        new_df = (
            updates[table]
            .join(changed_files_df, "source_file", "left_semi")
            .withColumn("loaded_at", loaded_at)
        )
        return replace_files(warehouse, table, changed_files_df, new_df)

    with warehouse.transaction():
        changed_rows_df, *_ = run_in_parallel(
            warehouse.spark,
            *[functools.partial(replace_changed_files, table) for table in updates],
            lambda: _write_quarantined_files(
                warehouse, get_quarantined_files(reports_df, checked_df)
            ),
        )
        if not changed_files_df.isEmpty() or not warehouse.has(TO_REVIEW):
            flagged_df = graded_df.join(
                changed_files_df, "source_file", "left_semi"
            ).filter(F.col("verification") != PAIR)
            warehouse.replace(TO_REVIEW, flagged_df.orderBy(*CLAIM_KEY))
        return upkeep.repair_facts(warehouse, changed_rows_df)
