"""Helpers for building small inputs and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from figuremill.operators.harvest import scan_documents
from figuremill.schemas import INPUT_TABLES


def day(offset):
    return datetime(2026, 1, 1) + timedelta(days=offset)


def make_figure_row(value="$1.0M", file="Acme_Q2_2025.pdf", at=day(0), **overrides):
    """Build a raw or delivered row for a fictional company."""
    row = {
        "source_file": file,
        "company_name": "Acme",
        "period": "Q2 2025",
        "currency": "USD",
        "canonical_metric": "arr",
        "reported_label": "Closing ARR",
        "value_raw": value,
        "verification": "pair",
        "notes": None,
    }
    return (*(row | overrides).values(), at)


def _arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; ``schema`` is an input table name or a DDL string."""
    schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def documents(spark, texts):
    """Create a documents DataFrame from a mapping of file names to texts."""
    return scan_documents(
        make_df(
            spark,
            "report_files",
            [(name, [text], day(0)) for name, text in texts.items()],
        )
    )


def write_table(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(INPUT_TABLES[table], rows), path)


def write_tables(data_dir, **tables):
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, sql, tables=INPUT_TABLES):
    """Run ``sql`` in DuckDB against the ``tables`` in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row):
    return [
        (
            (1, 0)
            if value is None
            else (0, float(f"{value:.7g}") if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected):
    """Assert the rows are equal as multisets, within floating-point tolerance. Either side may be a DataFrame."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
