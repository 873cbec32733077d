"""Ingest PDF page text into the warehouse and audit loaded figures against archived files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.functions.filenames import is_report
from figuremill.operators.grading import DOWNGRADED, regrade_figures
from figuremill.operators.pdf_pages import OK, decode_pdfs
from figuremill.plans.parallel import run_in_parallel
from figuremill.schemas import INPUT_TABLES, schema
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import Warehouse

DECODED_FILES = "decoded_files"
UNREADABLE_FILES = "unreadable_files"
DOWNGRADED_FIGURES = "downgraded_figures"

_VERSION_KEY = ["source_file", "content_hash"]


def decode_reports(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Return the ``status`` and ``pages`` of each report in ``files_df``, decoding only new file versions.

    Versions are keyed by file name and content hash, so a corrected file is decoded again. Unreadable files
    are recorded with their status and retried on the next run.
    """
    files_df = files_df.filter(is_report("source_file")).withColumn(
        "content_hash", F.sha2("content", 256)
    )
    with warehouse.transaction():
        warehouse.create(
            DECODED_FILES,
            schema(*_VERSION_KEY, pages=INPUT_TABLES["report_files"]["pages"].dataType),
        )
        new_df = files_df.select(*_VERSION_KEY, "content").join(
            warehouse.read(DECODED_FILES), _VERSION_KEY, "left_anti"
        )
        decoded_df = materialise(decode_pdfs(new_df))
        is_readable = F.col("status") == OK
        _, unreadable_df = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append(
                DECODED_FILES, decoded_df.filter(is_readable).drop("status")
            ),
            lambda: warehouse.replace(
                UNREADABLE_FILES,
                decoded_df.filter(~is_readable).select("source_file", "status"),
            ),
        )
    readable_df = warehouse.read(DECODED_FILES).join(
        materialise(files_df.select(*_VERSION_KEY)), _VERSION_KEY, "left_semi"
    )
    return readable_df.select(
        "source_file", F.lit(OK).alias("status"), "pages"
    ).unionByName(unreadable_df, True)


def audit_archive(
    warehouse: Warehouse, files_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Regrade the figures in ``raw_df`` against the archived file contents and return the old and new grades.

    Overwrites the downgraded figures table. The loaded figures are not modified.
    """
    audit_df = materialise(regrade_figures(raw_df, decode_reports(warehouse, files_df)))
    warehouse.replace(
        DOWNGRADED_FIGURES,
        audit_df.filter(F.col("outcome") == DOWNGRADED).orderBy(*audit_df.columns),
    )
    return audit_df
