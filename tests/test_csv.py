"""Tests for CSV validation, parsing and export. All malformed CSV samples in this module are synthetic."""

import itertools
import random

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from figuremill.plans.export import export_csv, export_folder, read_export
from figuremill.queries import handover
from figuremill.queries.sql import statement
from figuremill.schemas import (
    DOCUMENT_NOTES,
    RAW_TABLE_COLUMNS,
    INPUT_TABLES,
    RAW_EXTRACTIONS,
)
from figuremill.sources import csv_files
from tests.support import assert_same_rows, day, make_df, collect_rows, read_table_rows

NOTES_HEADER = "source_file,note_type,note"


def reference_parse_csv(text):
    """Parse CSV text into records, or return None if its quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    characters = text + "\n" if not text.endswith("\r") else text + "\r\n"
    for index, character in enumerate(characters):
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"':
            if state == "bare":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif characters[index : index + 2] == "\r\n" or (
            character == "\n" and state == "start" and not fields
        ):
            continue
        elif character in ",\n":
            fields = [*fields, field or None]
            field = ""
            state = "start"
            if character == "\n":
                records, fields = [*records, tuple(fields)], []
        elif state == "closed":
            return None
        else:
            state, field = "bare", field + character
    return None if state == "quoted" else records


def checked(name, text):
    """Return a file's expected validation row and its records (empty if the file is invalid)."""
    header = text.replace("\r\n", "\n").split("\n")[0]
    table = next(
        (
            table
            for table, columns in RAW_TABLE_COLUMNS.items()
            if ",".join(columns) == header
        ),
        None,
    )
    records = reference_parse_csv(text)
    if table is None:
        return (name, None, "bad_header", None), []
    if records is None or any(
        len(record) != len(records[0]) or record[0] is None for record in records
    ):
        return (name, table, "bad_record", None), []
    return (name, table, "ok", len(records) - 1), [
        (name, *record) for record in records[1:]
    ]


def get_valid_records(files, table):
    return [
        record
        for validation, records in itertools.starmap(checked, files)
        if validation[1] == table
        for record in records
    ]


def test_validation_and_parsing_match_reference_on_all_short_inputs(spark):
    suffixes = (
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n\r', repeat=length)
    )
    texts = [
        f"{NOTES_HEADER}{prefix}{suffix}"
        for suffix in suffixes
        for prefix in ("", "\r\n", "\nf,t,")
    ]
    files = [(str(index), text) for index, text in enumerate(texts)]
    files_df = make_df(spark, "csv_files", files).repartition(8)
    assert_same_rows(
        csv_files.check_files(files_df), [checked(*file)[0] for file in files]
    )
    assert_same_rows(
        csv_files.parse_files(files_df, DOCUMENT_NOTES),
        get_valid_records(files, DOCUMENT_NOTES),
    )


def test_validates_and_reads_exported_files(spark, data_dir):
    files = read_table_rows(data_dir, "csv_files")
    assert_same_rows(
        handover.check_csv_files(spark, data_dir), [checked(*file)[0] for file in files]
    )
    assert_same_rows(
        handover.read_extraction_csv(spark, data_dir),
        get_valid_records(files, RAW_EXTRACTIONS),
    )


def test_long_files_and_fields_do_not_cause_stack_overflow(spark):
    text = NOTES_HEADER + '\nf,t,"' + 'a""\n' * 200_000 + '"' + "\nf,t,n" * 200_000
    files_df = make_df(spark, "csv_files", [("long", text), ("cut", text + ',"')])
    assert collect_rows(
        csv_files.check_files(files_df).select("status", "n_records")
    ) == [("ok", 200_001), ("bad_record", None)]
    assert (
        csv_files.parse_files(files_df, DOCUMENT_NOTES)
        .selectExpr("max(length(note))")
        .first()[0]
        == 600_000
    )


def test_notes_round_trip_through_export(spark, data_dir):
    expected = [
        tuple(field or None for field in row[:3])
        for row in read_table_rows(data_dir, DOCUMENT_NOTES)
    ]
    assert_same_rows(handover.export_notes_csv(spark, data_dir), expected)


def test_arbitrary_text_round_trips_through_export_and_strict_parser(spark, warehouse):
    rng = random.Random(3)
    fragments = [
        *'a,"\\#\n\r\t \0é\x85',
        "\r\n",
        '""',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "null",
        "\U0001d11e",
    ]

    def generate_text(min_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(min_fragments, 5)))

    notes = [
        (generate_text(1), generate_text(0), generate_text(0)) for _ in range(5000)
    ] + [("long", "t", 'x"\n' * 100_000)]
    export_csv(
        warehouse,
        DOCUMENT_NOTES,
        make_df(spark, DOCUMENT_NOTES, [("replaced", "t", "n", day(0))]),
    )
    export_csv(
        warehouse,
        DOCUMENT_NOTES,
        make_df(spark, DOCUMENT_NOTES, [(*note, day(0)) for note in notes]),
    )

    expected = [tuple(field or None for field in note) for note in notes]
    files_df = csv_files.read_csv_texts(spark, export_folder(warehouse, DOCUMENT_NOTES))
    assert_same_rows(
        csv_files.parse_files(files_df, DOCUMENT_NOTES).drop("file_name"), expected
    )
    assert_same_rows(read_export(warehouse, DOCUMENT_NOTES), expected)


def test_rejects_lookup_with_mismatched_header(spark, tmp_path):
    (tmp_path / "map.csv").write_text("canonical_company,reported_name\nA,B\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        csv_files.read_csv(
            spark, str(tmp_path / "map.csv"), INPUT_TABLES["entity_map"]
        ).collect()
