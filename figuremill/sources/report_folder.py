"""Read directories of report files and classifier responses as DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_files(spark: SparkSession, input_dir: str, glob_pattern: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter=glob_pattern
    )
    return files_df.select(
        F.substring_index("path", "/", -1).alias("source_file"),
        "content",
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )


def _report_name(extension: str) -> Column:
    """Normalise ``source_file`` to the report's PDF name, e.g. ``A.txt`` and ``A.pdf.txt`` to ``A.pdf``."""
    return F.regexp_replace("source_file", rf"(\.pdf)?\.{extension}\z", ".pdf").alias(
        "source_file"
    )


def read_pdf_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each ``*.pdf`` file in ``input_dir`` as a row of ``source_file``, ``content`` and ``received_at``."""
    return _read_files(spark, input_dir, "*.pdf")


def read_text_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read pre-extracted report text from UTF-8 ``*.txt`` files with pages delimited by form feeds."""
    pages = F.split(F.make_valid_utf8(F.col("content").cast("string")), "\f")
    return _read_files(spark, input_dir, "*.txt").select(
        _report_name("txt"), pages.alias("pages"), "received_at"
    )


def read_record_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read classifier responses from ``*.json`` files named after their reports."""
    return _read_files(spark, input_dir, "*.json").select(
        _report_name("json"),
        F.col("content").cast("string").alias("record_json"),
        F.col("received_at").alias("extracted_at"),
    )
