import random
import re

from pyspark.sql import functions as F

from figuremill.operators import harvest
from tests.awkward import report_text
from tests.support import (
    assert_same_rows,
    day,
    documents,
    make_df,
    get_physical_plan,
    collect_rows,
)


def collect_pairs(spark, *lines, name="Acme_Q2_2025.pdf"):
    pairs_df = harvest.extract_pairs(documents(spark, {name: "\n".join(lines)}))
    return collect_rows(
        pairs_df.orderBy("line_no").select("period", "label_raw", "value_raw")
    )


def reference_extract_pairs(text, report_period):
    """Yield the expected pairs, resolving each value independently from one-letter type codes of the preceding lines."""
    lines = [line.strip() for line in text.splitlines() if line.strip()]

    def classify_line(line):
        if re.fullmatch(harvest.PERIOD_LINE, line):
            return "P"
        if re.fullmatch(harvest.VALUE_LINE, line):
            return "V"
        return "H" if line in harvest.HEADER_WORDS else "L" if len(line) < 60 else "T"

    line_types = "".join(map(classify_line, lines))
    for row_match in re.finditer("LP*(V+)", line_types):
        last_header = [
            None,
            *re.finditer("P+|H(?=[PV])", line_types[: row_match.start(1) + 1]),
        ][-1]
        periods = (
            lines[slice(*last_header.span())]
            if last_header and last_header[0] != "H"
            else [report_period]
        )
        if len(row_match[1]) > len(periods):
            periods = [report_period]
        for index, period in zip(range(*row_match.span(1)), periods, strict=False):
            yield index + 1, period, lines[row_match.start()], lines[index]


def test_pairs_values_with_period_columns(spark):
    assert collect_pairs(
        spark, "Metric", "Q2 2025", "Q1 2025", "ARR", "$9.1M", "$8.7M", "Staff", "41"
    ) == [
        ("Q2 2025", "ARR", "$9.1M"),
        ("Q1 2025", "ARR", "$8.7M"),
        ("Q2 2025", "Staff", "41"),
    ]


def test_row_wider_than_header_keeps_first_value_for_report_period(spark):
    assert collect_pairs(spark, "Q4 2024", "Trial", "12", "$3.0M") == [
        ("Q2 2025", "Trial", "12")
    ]
    assert collect_pairs(spark, "Trial", "12", name="notes.pdf") == [
        ("unknown", "Trial", "12")
    ]


def test_only_last_of_consecutive_text_lines_can_be_a_label(spark):
    assert collect_pairs(spark, "Q1 2024", "Stage", "Cash", "5") == [
        ("Q1 2024", "Cash", "5")
    ]
    assert collect_pairs(spark, "Q1 2024", "Cash", "Stage", "5", "Staff", "6") == [
        ("Q2 2025", "Staff", "6")
    ]
    assert collect_pairs(spark, "Cash", "x" * 60, "5") == []


def test_label_carries_across_period_headers_but_applies_to_one_row(spark):
    assert collect_pairs(spark, "Cash", "Q1 2024", "5", "Q2 2024", "6") == [
        ("Q1 2024", "Cash", "5")
    ]


def test_extract_pairs_matches_reference_on_random_texts(spark):
    rng = random.Random(7)
    texts = {
        f"Firm{n}_Q1_2020.pdf": report_text(rng, rng.randint(0, 80)) for n in range(600)
    }
    expected = [
        (name, *pair)
        for name, text in texts.items()
        for pair in reference_extract_pairs(text, "Q1 2020")
    ]
    assert len(expected) > 2000
    assert_same_rows(
        harvest.extract_pairs(documents(spark, texts)).drop(
            "file_company", "file_period"
        ),
        expected,
    )


def test_treats_null_pages_as_empty(spark):
    files = [
        ("a.pdf", [None, "x", None], day(0)),
        ("b.pdf", None, day(0)),
        ("c.pdf", [], day(0)),
        ("d.PDF", ["x"], day(0)),
    ]
    scanned_df = harvest.scan_documents(make_df(spark, "report_files", files)).select(
        "source_file", "n_pages", "report_text"
    )
    assert_same_rows(
        scanned_df, [("a.pdf", 3, "\nx\n"), ("b.pdf", 0, ""), ("c.pdf", 0, "")]
    )


def test_extracts_all_pairs_from_million_line_document_without_shuffle(spark):
    text = F.concat(
        F.repeat(F.lit("Q1 2025\n"), 100_000),
        F.repeat(F.lit("Site\n1\n2\n"), 200_000),
        F.repeat(F.lit("Metric\nQ2 2025\nCash\n3\n"), 100_000),
    )
    files_df = spark.range(1).select(
        F.format_string("%d.pdf", "id").alias("source_file"),
        F.array(text).alias("pages"),
    )
    pairs_df = harvest.extract_pairs(harvest.scan_documents(files_df))
    assert "Exchange" not in get_physical_plan(pairs_df)
    assert dict(pairs_df.groupBy("period").count().collect()) == {
        "Q1 2025": 400_000,
        "Q2 2025": 100_000,
    }
