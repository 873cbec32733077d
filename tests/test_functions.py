from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from figuremill.functions import filenames, periods, text, values
from figuremill.session import changed_settings
from tests.support import make_df, collect_rows


def evaluate(spark, inputs, *columns):
    """Evaluate the column expressions on each input string and return the results keyed by input."""
    rows = collect_rows(
        make_df(spark, "given string", [(value,) for value in inputs]).select(
            "given", *columns
        )
    )
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_parses_unit_sign_and_scale_from_raw_values(spark):
    expected = {
        "$7.3M": ("currency_m", 7.3),
        "($0.55M)": ("currency_m", -0.55),
        "(640k)": ("currency_m", -640 * 0.001),
        "1.25B": ("currency_m", 1250.0),
        "64%": ("pct", 64.0),
        "5% of 2B": ("pct", 5.0),
        "+420 bps": ("bps", 420.0),
        "(1.18x)": ("ratio_x", -1.18),
        "2,310": ("count", 2310.0),
        "$-5M": ("currency_m", 5.0),
        " -5": ("count", 5.0),
        "8,4M": ("currency_m", 84.0),
        "7.3m": ("count", 7.3),
        "5M\n": ("count", 5.0),
        "5M))": ("count", 5.0),
        "n/a": ("count", None),
        "\N{FULLWIDTH DIGIT FIVE}M": ("currency_m", None),
        None: ("count", None),
    }
    assert (
        evaluate(
            spark, expected, values.value_unit("given"), values.value_number("given")
        )
        == expected
    )
    parseable = evaluate(spark, expected, values.is_parseable_value("given"))
    assert all(
        bool(parseable[value]) == (number is not None)
        for value, (_, number) in expected.items()
    )


def test_parses_quarter_and_year_in_any_position(spark):
    expected = {
        "Q2 2025": (2, 2025, 2025.25),
        "2024 Q4": (4, 2024, 2024.75),
        "Q3 FY20221": (3, 2022, 2022.5),
        "FY 2024": (None, 2024, None),
        "Q4 '21": (4, None, None),
        "q1 2024": (None, 2024, None),
        None: (None, None, None),
    }
    assert (
        evaluate(spark, expected, *periods.period_parts("given").values()) == expected
    )


def test_quarter_arithmetic_crosses_year_boundary(spark):
    next_quarter = periods.quarter_number("given") + 1
    actual = evaluate(
        spark,
        ["Q4 2023", "Q1 2024"],
        periods.quarter_label(next_quarter),
        periods.quarter_end(next_quarter),
    )
    assert actual == {
        "Q4 2023": ("Q1 2024", date(2024, 3, 31)),
        "Q1 2024": ("Q2 2024", date(2024, 6, 30)),
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_ignore_session_time_zone(spark, zone):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 7)
    literal = periods.timestamp_ntz_literal(dst_gap_timestamp)
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp, seconds = (
            spark.range(1).select(literal, periods.seconds_since_epoch(literal)).first()
        )
    assert (timestamp, str(seconds)) == (dst_gap_timestamp, "1772937000.000007")


def test_parses_company_period_and_source_type_from_file_names(spark):
    expected = {
        "Blue_Heron_Q2_2025.pdf": ("Blue Heron", "Q2 2025", "Q2 2025", "standalone"),
        "A_Q1_2024_Q2_2025.pdf": ("A Q1 2024", "Q2 2025", "Q1 2024", "standalone"),
        "Acme_Q2_1999.pdf": ("Acme", "Q2 1999", "", "standalone"),
        "Acme_Q2_2025_v2.pdf": (None, None, "Q2 2025", "standalone"),
        "Acme_q2_2025.pdf": (None, None, "", "standalone"),
        "_Q2_2025.pdf": (None, None, "Q2 2025", "standalone"),
        "Portfolio_Snapshot_Q2_2025.pdf": (None, "Q2 2025", "Q2 2025", "snapshot"),
        "PORTFOLIO-SNAPSHOT_X_Q2_2025.pdf": (
            "PORTFOLIO-SNAPSHOT X",
            "Q2 2025",
            "Q2 2025",
            "snapshot",
        ),
    }
    parsers = (
        filenames.file_company,
        filenames.file_period,
        filenames.document_period,
        filenames.source_type,
    )
    assert evaluate(spark, expected, *[parse("given") for parse in parsers]) == expected


def test_normalisation_and_line_splitting_match_python(spark):
    samples = [
        "  Gross \t MARGIN\N{NO-BREAK SPACE}",
        "4 3\tbps \N{THIN SPACE} ",
        "É\r\n\n a b \x1cc\x85",
        "",
        " \n",
    ]
    expected = {
        sample: (
            " ".join(sample.replace("\x1c", "\0").split())
            .replace("\0", "\x1c")
            .lower(),
            sample.replace(" ", "").strip(),
            [line.strip() for line in sample.splitlines() if line.strip()],
        )
        for sample in samples
    }
    transforms = (text.normalise_label, text.normalise_value, text.clean_lines)
    assert (
        evaluate(spark, samples, *[transform("given") for transform in transforms])
        == expected
    )


def test_long_whitespace_runs_take_linear_time(spark):
    whitespace = F.repeat(F.lit("\t"), 2_000_000)
    padded = F.concat(
        whitespace, F.lit("1"), whitespace, F.col("id").cast("string"), whitespace
    )
    lengths = [
        F.length(column)
        for column in (text.normalise_label(padded), text.normalise_value(padded))
    ]
    assert tuple(
        spark.range(1).select(*lengths, F.size(text.clean_lines(padded))).first()
    ) == (3, 2_000_002, 1)
