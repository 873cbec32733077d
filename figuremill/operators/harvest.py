"""Parses tables from report text in which each cell is on its own line.

Each document is one input row and can be parsed independently. Parsing therefore uses array functions
within the row, runs in time linear in the document's length, and needs no shuffle or sort.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.arrays import slice_segment, bind_once, split_into_segments
from figuremill.functions.filenames import file_company, file_period, is_report
from figuremill.functions.text import clean_lines
from figuremill.vocabulary import UNKNOWN

PERIOD, VALUE, TEXT = "period", "value", "text"

# Full-line patterns for quarter headings and values, the words that mark a table's top-left header
# cell, and the length at which a line is treated as prose rather than a label.
PERIOD_LINE = r"Q[1-4] 20\d\d"
VALUE_LINE = r"\(?[+\-]?\$?[\d,]+(\.\d+)?\s*(M|B|k|K|bps|x|%)?\)?"
HEADER_WORDS = (
    "Metric",
    "Item",
    "KPI",
    "Stage",
    "Sector",
    "Platform Metric",
    "Opportunities",
    "Total Pipeline",
    "Weighted",
    "Outstanding Balance",
    "Share of Book",
)
LABEL_LENGTH_LIMIT = 60


def scan_documents(report_files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each report's text, the company and quarter from its file name, and ``passthrough_cols``."""
    return report_files.filter(is_report("source_file")).select(
        "source_file",
        file_company("source_file").alias("file_company"),
        file_period("source_file").alias("file_period"),
        F.coalesce(F.array_size("pages"), F.lit(0)).alias("n_pages"),
        F.coalesce(F.array_join("pages", "\n", null_replacement=""), F.lit("")).alias(
            "report_text"
        ),
        *passthrough_cols,
    )


def line_kind(line: Column) -> Column:
    """Classify a cleaned line as a quarter heading, a value or text."""
    return (
        F.when(line.rlike(rf"(?U)\A{PERIOD_LINE}\z"), PERIOD)
        .when(line.rlike(rf"(?U)\A{VALUE_LINE}\z"), VALUE)
        .otherwise(TEXT)
    )


def _is_header(line: Column) -> Column:
    return line.isin(*HEADER_WORDS)


def _is_label_candidate(line: Column, kind: Column) -> Column:
    return (kind == TEXT) & ~_is_header(line) & (F.length(line) < LABEL_LENGTH_LIMIT)


def _find_runs(lines: Column) -> Column:
    """Group consecutive lines of the same kind into runs: ``array<struct<offset, size, kind>>``."""

    def build_runs(kinds: Column) -> Column:
        segments = split_into_segments(
            kinds, lambda kind, index: kind != F.get(kinds, index - 1)
        )
        return F.transform(
            segments, lambda run: run.withField("kind", F.get(kinds, run["offset"]))
        )

    return bind_once(F.transform(lines, line_kind), build_runs)


def _tables(lines: Column, runs: Column) -> Column:
    """Group runs into tables, each with its ``quarters`` and labelled ``rows``.

    A new table starts at quarter headings, which become its quarters, or at a header word, in which case
    it has no quarters. A row's label is the line before its values, skipping any quarter headings.
    """

    def get_last_line(run: Column) -> Column:
        return F.get(lines, run["offset"] + run["size"] - 1)

    def get_label_run(position: Column) -> Column:
        return F.get(
            runs,
            position
            - F.when(F.get(runs, position - 1)["kind"] == PERIOD, 2).otherwise(1),
        )

    def is_row(position: Column) -> Column:
        label_run = get_label_run(position)
        return (F.get(runs, position)["kind"] == VALUE) & _is_label_candidate(
            get_last_line(label_run), label_run["kind"]
        )

    def build_row(position: Column) -> Column:
        run = F.get(runs, position)
        return F.struct(
            get_last_line(get_label_run(position)).alias("label_raw"),
            (run["offset"] + 1).alias("first_line_no"),
            slice_segment(lines, run).alias("values"),
        )

    def is_table_start(run: Column, _: Column) -> Column:
        return (run["kind"] == PERIOD) | (
            (run["kind"] == TEXT) & _is_header(get_last_line(run))
        )

    def build_table(segment: Column) -> Column:
        first_run = F.get(runs, segment["offset"])
        positions = F.sequence(
            segment["offset"], segment["offset"] + segment["size"] - 1
        )
        return F.struct(
            F.when(first_run["kind"] == PERIOD, slice_segment(lines, first_run)).alias(
                "quarters"
            ),
            F.transform(F.filter(positions, is_row), build_row).alias("rows"),
        )

    return F.transform(split_into_segments(runs, is_table_start), build_table)


@cache
def _parse_report_tables() -> Column:
    """Return a single-element array containing a struct of the report's ``n_lines`` and ``tables``."""

    def parse_lines(lines: Column) -> Column:
        tables = bind_once(_find_runs(lines), lambda runs: _tables(lines, runs))
        return F.struct(
            F.size(lines).cast("bigint").alias("n_lines"), tables.alias("tables")
        )

    return F.transform(F.array(clean_lines("report_text")), parse_lines)


@cache
def _parse_report_runs() -> Column:
    def build_runs_with_text(lines: Column) -> Column:
        return F.transform(
            _find_runs(lines),
            lambda run: run.withField(
                "text", F.array_join(slice_segment(lines, run), "\n")
            ),
        )

    return bind_once(clean_lines("report_text"), build_runs_with_text)


def explode_document_lines(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each document into one row per cleaned line, numbered from 1, keeping ``passthrough_cols``."""
    lines = documents.select(
        "*", F.posexplode(clean_lines("report_text")).alias("index", "line_text")
    )
    return lines.select(
        "source_file",
        (F.col("index") + 1).alias("line_no"),
        "line_text",
        *passthrough_cols,
    )


def classify_lines(documents: DataFrame) -> DataFrame:
    """Return each cleaned line with its kind and flags for table headers and label candidates."""
    line = F.col("line_text")
    kind = line_kind(line)
    return explode_document_lines(documents).withColumns(
        {
            "kind": kind,
            "is_header": _is_header(line),
            "can_label": _is_label_candidate(line, kind),
        }
    )


def explode_line_runs(documents: DataFrame) -> DataFrame:
    """Return one row per run of consecutive lines of the same kind. Tables are parsed from these runs."""
    runs = documents.select(
        "source_file", F.posexplode(_parse_report_runs()).alias("index", "run")
    )
    return runs.select(
        "source_file",
        (F.col("index") + 1).alias("run_no"),
        "run.kind",
        (F.col("run.offset") + 1).alias("first_line_no"),
        F.col("run.size").cast("bigint").alias("n_lines"),
        F.col("run.text").alias("run_text"),
    )


def parse_tables(documents: DataFrame) -> DataFrame:
    """Parse each document, replacing its text with ``n_lines`` and nested ``tables``."""
    return documents.select(
        "source_file", "file_company", "file_period", F.inline(_parse_report_tables())
    )


def extract_pairs(documents: DataFrame) -> DataFrame:
    """Extract the verbatim label-value pairs and their periods from each document's tables."""
    return explode_table_pairs(parse_tables(documents))


def explode_table_pairs(parsed_documents: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_tables` into one row per label-value pair.

    Values are matched to the table's quarters by position. A row with more values than quarters is not
    a quarterly layout, so only its first value is kept and assigned to the report's own quarter.
    """
    cells = (
        parsed_documents.select(
            "source_file", "file_company", "file_period", F.inline("tables")
        )
        .select("*", F.inline("rows"))
        .withColumn("by_quarter", F.array_size("values") <= F.array_size("quarters"))
        .select("*", F.posexplode("values").alias("index", "value_raw"))
    )
    by_quarter = F.col("by_quarter")
    index = F.col("index")
    period = F.coalesce(
        F.when(by_quarter, F.get("quarters", index)), "file_period", F.lit(UNKNOWN)
    )
    return cells.filter(by_quarter | (index == 0)).select(
        "source_file",
        (F.col("first_line_no") + index).alias("line_no"),
        "file_company",
        "file_period",
        period.alias("period"),
        "label_raw",
        "value_raw",
    )
