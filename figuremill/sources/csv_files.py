"""CSV I/O for the extraction-to-warehouse handoff and manually maintained lookup tables.

Dialect: fields are comma-delimited and records end in CRLF or LF. Double-quoted fields may contain commas,
line breaks and doubled quotes. Backslashes are literal, and empty fields are null.

External files are accepted or rejected as a whole. Spark's CSV reader silently repairs malformed quotes
and can't identify the offending file, so these files are validated against the grammar with regexes. The
patterns use possessive quantifiers, so they never backtrack and run in linear time on files of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from figuremill.functions.text import find_all
from figuremill.schemas import RAW_TABLE_COLUMNS

OK = "ok"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"

# Multiline CSV files aren't splittable, so cap each exported file at a size that one task can read.
MAX_RECORDS_PER_FILE = 250_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD = r'(?>(?:"[^"]*+")++|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_EMPTY_FIRST_FIELD = '(?:"")?,'


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV files, each with a header."""
    df.write.options(
        **_DIALECT, lineSep="\n", emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(output_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read trusted CSV files, such as exports or lookup tables. Fails on a header mismatch or malformed record."""
    # Unless charToEscapeQuoteEscaping is set, the reader defaults it to NUL and drops that character.
    reader = spark.read.schema(schema).options(
        **_DIALECT, charToEscapeQuoteEscaping='"'
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)


def read_csv_texts(spark: SparkSession, *input_dirs: str) -> DataFrame:
    """Read each ``*.csv`` file under ``input_dirs`` as one row of ``file_name`` and ``csv_text``."""
    files_df = spark.read.text(
        list(input_dirs),
        wholetext=True,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("csv_text"),
    )


def _valid_file_pattern(n_fields: int) -> str:
    record_pattern = f"(?!{_EMPTY_FIRST_FIELD})" + ",".join([_FIELD] * n_fields)
    return rf"\A[^\r\n]*+(?:\r?\n(?:{record_pattern})?+)*+\z"


def _has_header(text: Column, columns: Sequence[str]) -> Column:
    header = ",".join(columns)
    return (
        (text == header)
        | text.startswith(header + "\n")
        | text.startswith(header + "\r\n")
    )


def _is_valid_csv(text: Column, columns: Sequence[str]) -> Column:
    return _has_header(text, columns) & text.rlike(_valid_file_pattern(len(columns)))


def check_files(files_df: DataFrame) -> DataFrame:
    """Return each file's target table, validation status and, if valid, record count."""
    text = F.col("csv_text")
    tables = RAW_TABLE_COLUMNS.items()
    target_table = F.coalesce(
        *[F.when(_has_header(text, columns), table) for table, columns in tables]
    )
    status = F.coalesce(
        *[F.when(_is_valid_csv(text, columns), OK) for _, columns in tables],
        F.when(target_table.isNull(), BAD_HEADER).otherwise(BAD_RECORD),
    )
    n_records = F.when(
        F.col("status") == OK, F.regexp_count(text, F.lit(_RECORD)) - 1
    ).cast("bigint")
    return files_df.withColumns(
        {"target_table": target_table, "status": status}
    ).select("file_name", "target_table", "status", n_records.alias("n_records"))


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection reason."""
    return check_files(files_df).filter(F.col("status") != OK).drop("n_records")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_files(files_df: DataFrame, table: str) -> DataFrame:
    """Parse all valid files for ``table`` into records, keeping field values as verbatim strings."""
    columns = RAW_TABLE_COLUMNS[table]
    text = F.col("csv_text")
    records_df = (
        files_df.filter(_is_valid_csv(text, columns))
        .select(
            "file_name", F.posexplode(find_all(text, _RECORD)).alias("index", "record")
        )
        .filter("index > 0")
    )
    split_df = records_df.withColumn(
        "fields", find_all(F.concat("record", F.lit(",")), f"({_FIELD}),", 1)
    )
    fields = F.col("fields")
    return split_df.select(
        "file_name",
        *[_unquote(fields[index]).alias(name) for index, name in enumerate(columns)],
    )
