"""Tests for prose extraction and classification, using fake model clients with synthetic responses and errors."""

import json
import re
import time

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from figuremill.functions.text import normalise_value
from figuremill.operators import classifier, records
from figuremill.operators.grading import grade_reports
from figuremill.operators.prose import find_prose_figures
from figuremill.plans.classify import FAILED_CALLS, classify_new_reports
from figuremill.queries import extraction
from figuremill.queries.inputs import Inputs
from figuremill.sources.model_client import RateLimits
from figuremill.vocabulary import METRICS
from tests.support import (
    assert_same_rows,
    day,
    documents,
    make_figure_row,
    make_df,
    collect_rows,
    read_table_rows,
    write_tables,
)

LONG_LABEL = "Result of the group before interest, tax, depreciation, amortisation and unusual items"
ALIASES = [
    ("cash", "cash_balance", 2),
    ("closing cash", "cash_balance", 1),
    ("employees", "headcount", 1),
    ("gm %", "gross_margin", 1),
    ("sales, net of refunds", "recognized_revenue", 1),
    ("licence revenue", "recognized_revenue", 9),
    ("monthly burn", "monthly_net_burn", 1),
    ("arr", "arr", 1),
    ("gross margin", "gross_margin", 1),
    ("headcount", "headcount", 1),
    ("cash and deposits", "cash_balance", 1),
    ("turnover for the quarter", "recognized_revenue", 1),
    (LONG_LABEL.lower(), "ebitda", 1),
    ("adjusted ebitda", "ebitda", 1),
]
UNTHROTTLED_LIMITS = RateLimits(
    requests_per_minute=1e9, parallel_calls=2, attempts=3, first_backoff_seconds=0.01
)


def test_prose_extraction_keeps_current_figures_and_skips_comparatives(spark):
    # The sentences, including their typos, are synthetic test data.
    cases = {
        "We hired. Closing\nCash stood at €6.1M when the quarter closed.": [
            ("Closing Cash", "€6.1M")
        ],
        "Sales, Net of Refunds rose to $4.9M, up from $4.4M in Q1 2025.": [
            ("Sales, Net of Refunds", "$4.9M")
        ],
        "GM % was 71 % and Monthly Burn came to ($0.4M).": [
            ("GM %", "71 %"),
            ("Monthly Burn", "($0.4M)"),
        ],
        '(1) Reported "Employees (est.)" stood at 1,204.': [("Employees", "1,204")],
        "We ended the quarter with 142 employees.": [("employees", "142")],
        "Cash was $3M in Q2 2025.": [("Cash", "$3M")],
        "Cash was $3M, and cash was $2M a year ago.": [("Cash", "$3M")],
        "Licence Revenue\n1M\nSales, net of refunds were 2M.": [
            ("Sales, net of refunds", "2M")
        ],
        "ARR reached $4.2 billion.": [("ARR", "$4.2 billion")],
        "Gross margin for the quarter was 54%.": [("Gross margin", "54%")],
        "Turnover for the quarter was 2M.": [("Turnover for the quarter", "2M")],
        "We report ARR of $4.2M.": [("ARR", "$4.2M")],
        "Notes on Q1\n(1) Headcount: 142 at quarter end.": [("Headcount", "142")],
        "Compared with last quarter, ARR rose to $4.2M.": [("ARR", "$4.2M")],
        "ARR went from $3M to $4M; the board took note.": [("ARR", "$4M")],
        "ARR as of Q2 was $4M (Q1: $3M).": [("ARR", "$4M")],
        "ARR stood at\n$4.2M\nin\nQ1 2025": [],
        "Q1 2025\nGoodwill\n1M\nARR stood at\n$4.2M\nwhen the quarter closed.": [
            ("ARR", "$4.2M")
        ],
        "The team ended the quarter at 199 employees.": [("employees", "199")],
        f"{LONG_LABEL} was (2M).": [(LONG_LABEL, "(2M)")],
        "In the second quarter of 2025, ARR was up 20% at USD 4M.": [("ARR", "USD 4M")],
        "Cash, which includes deposits, remained at $3M on 30 June 2025.": [
            ("Cash", "$3M")
        ],
        "ARR of $4.2M beat our target.": [("ARR", "$4.2M")],
        "We closed Q2 with $6.1M in cash.": [("cash", "$6.1M")],
        "Gros Margin was 54% and Monthly Burrn was (1M).": [
            ("Gros Margin", "54%"),
            ("Monthly Burrn", "(1M)"),
        ],
        "We ended the quarter with 142 emplyees.": [("emplyees", "142")],
        "Adj. EBITDA – continuing stood at ~$2M.": [("Adj. EBITDA", "$2M")],
        "Adj. EBITDA – forecast stood at $2M.": [],
        "Cross margin was 54%.": [],
        "AR was $2M.": [],
        "We closed Q1 with $6.1M in cash.": [],
        "ARR was $3.1M at the end of March.": [],
        "At the start of the quarter, ARR was $3M.": [],
        "ARR (Q1) was $3M.": [],
        "If the deal closes, ARR is $9M.": [],
        "Growth in ARR was 20%.": [],
        "ARR was $4M - $5M.": [],
        "In Q1, ARR was $3.1M.": [],
        "In Q1, cash and deposits were $3.1M and ARR was $2M.": [],
        "In 2023 ARR was $2.0M.": [],
        "ARR as of Q1 was $3M.": [],
        "We stood at 90 employees (note 1) in Q1 2025.": [],
        "Our target for next year's ARR is $9.0M.": [],
        "We expect ARR of $9M before long.": [],
        "ARR is forecast at $9M.": [],
        "Headcount was 3 weeks late.": [],
        "Quickcash was $2M.": [],
        "Cash was roughly 6M in Q4 2024.": [],
        "Last quarter, cash was $2M.": [],
        '"Cash" now leaves out deposits, worth 0.7M this quarter.': [],
        "Goodwill stood at $9M.": [],
        "Closing Cash\n$5.04M\nCash stood at $5M.": [],
    }
    texts = {f"Firm{i}_Q2_2025.pdf": text for i, text in enumerate(cases)}
    result_df = find_prose_figures(
        documents(spark, texts), make_df(spark, "label_aliases", ALIASES)
    )
    expected = [
        (name, "Q2 2025", *figure)
        for name, text in texts.items()
        for figure in cases[text]
    ]
    assert_same_rows(
        result_df.select("source_file", "period", "reported_label", "value_raw"),
        expected,
    )


def test_commentary_extraction_skips_figures_already_in_report_tables(spark, tmp_path):
    commentary = [
        ("A_Q2_2025.pdf", "Cover note\ncash was 5 million. ARR is\n(1.4\nmillion)."),
        ("B_Q2_2025.pdf", None),
    ]
    reports = [("A_Q2_2025.pdf", ["Cash\n5M"], day(0))]
    data_dir = write_tables(
        tmp_path,
        report_files=reports,
        report_commentary=commentary,
        label_aliases=ALIASES,
    )
    result_df = extraction.extract_commentary_figures(spark, data_dir)
    assert collect_rows(
        result_df.select("canonical_metric", "value_raw", "value_short")
    ) == [("arr", "(1.4 million)", "(1.4M)")]


def test_snapshot_commentary_is_deduplicated_against_same_company_tables(
    spark, tmp_path
):
    name = "Portfolio_Snapshot_Q2_2025.pdf"
    commentary = "ARR was 9M.\nAcme\nCash was 5M. ARR was 2M.\n(1) Headcount: 14\nTarget Inc.\nCash was 5M. ARR was 2M."
    data_dir = write_tables(
        tmp_path,
        report_files=[(name, ["Acme\nCash\n5.0M\nTarget Inc.\nHeadcount\n14"], day(0))],
        report_commentary=[(name, commentary)],
        raw_extractions=[make_figure_row()],
        entity_map=[("Target Inc.", "Bullseye")],
        label_aliases=ALIASES,
    )
    result_df = extraction.extract_commentary_figures(spark, data_dir)
    assert_same_rows(
        result_df.select("reported_company", "canonical_metric", "value_raw"),
        [
            (None, "arr", "9M"),
            ("Acme", "arr", "2M"),
            ("Acme", "headcount", "14"),
            ("Target Inc.", "cash_balance", "5M"),
            ("Target Inc.", "arr", "2M"),
        ],
    )


def test_prose_figures_mostly_match_classifier_claims_from_running_text(
    spark, medium_dir
):
    inputs = Inputs(spark, medium_dir)
    key_cols = ("source_file", "canonical_metric", normalise_value("value_raw"))
    graded_df = grade_reports(inputs.documents(), inputs.checked_records())
    all_claims, prose_claims = (
        set(collect_rows(df.select(*key_cols)))
        for df in (graded_df, graded_df.filter(F.col("notes").contains("running text")))
    )
    classified_files = {row[0] for row in all_claims}
    extracted = {
        row
        for row in collect_rows(
            extraction.extract_prose_figures(spark, medium_dir).select(*key_cols)
        )
        if row[0] in classified_files
    }
    assert len(extracted & prose_claims) >= 0.85 * len(prose_claims) > 20
    assert len(extracted & all_claims) >= 0.85 * len(extracted)


def test_extracts_record_using_only_aliases(spark):
    text = "Acme Ltd\nMetric\nQ2 2025\nQ1 2025\nCash\n5M\n6M\n"
    text += "We keep our books in pounds\nsterling. Employees stood at 41."
    reports_df = documents(
        spark,
        {
            "Acme_Q2_2025.pdf": text,
            "Portfolio_Snapshot_Q2_2025.pdf": text,
            "empty.pdf": "",
        },
    )
    records_df = classifier.extract_records_with_aliases(
        reports_df, make_df(spark, "label_aliases", ALIASES)
    )
    graded_df = grade_reports(reports_df, records.check_records(records_df))
    assert_same_rows(
        graded_df.select(
            "company_name",
            "currency",
            "period",
            "canonical_metric",
            "value_raw",
            "verification",
        ),
        [
            ("Acme Ltd", "GBP", "Q2 2025", "cash_balance", "5M", "pair"),
            ("Acme Ltd", "GBP", "Q1 2025", "cash_balance", "6M", "pair"),
            ("Acme Ltd", "GBP", "Q2 2025", "headcount", "41", "none"),
        ],
    )


def test_every_single_company_report_gets_exactly_one_valid_record(spark, data_dir):
    checked_df = records.check_records(
        extraction.classify_reports_by_alias(spark, data_dir)
    )
    names = [
        name
        for name, *_ in read_table_rows(data_dir, "report_files")
        if name.endswith(".pdf")
    ]
    expected = [
        (name, "ok") for name in names if not re.match("(?i)portfolio.snapshot", name)
    ]
    assert_same_rows(checked_df.select("source_file", "status"), expected)


def test_model_prompt_lists_every_metric():
    assert all(f"\n{metric} " in classifier.INSTRUCTIONS for metric in METRICS)


def test_alias_records_mostly_match_classifier_records(spark, medium_dir):
    def get_first_company_by_file(checked_df):
        claims_df = records.flatten_claims(checked_df).filter("company_no = 1")
        return {
            row.source_file: (row.company_name, row.currency)
            for row in claims_df.collect()
        }

    alias_companies = get_first_company_by_file(
        records.check_records(extraction.classify_reports_by_alias(spark, medium_dir))
    )
    model_companies = get_first_company_by_file(
        Inputs(spark, medium_dir).checked_records()
    )
    pairs = [
        (alias_companies[name], model_companies[name])
        for name in alias_companies.keys() & model_companies.keys()
        if "unknown" not in (*alias_companies[name], *model_companies[name])
    ]
    assert (
        sum(actual == expected for actual, expected in pairs) >= 0.9 * len(pairs) > 200
    )


def test_rerun_classifies_only_failed_or_changed_reports(spark, warehouse):
    def connect_to_flaky_model():
        calls = []

        def call_model(instructions, response_schema, name, text):
            calls.append(name)
            if name == "down.pdf" or (name == "busy.pdf" and calls.count(name) < 3):
                raise TimeoutError("busy")
            if name == "long.pdf":
                raise ValueError("too long")
            return (
                "no idea"
                if name == "vague.pdf"
                else json.dumps({"companies": [], "entity_notes": f"first {len(text)}"})
            )

        return call_model

    def get_notes_by_file(df):
        return dict(
            df.select(
                "source_file", F.get_json_object("record_json", "$.entity_notes")
            ).collect()
        )

    reports_df = documents(
        spark,
        {
            f"{name}.pdf": "x" * 50_000
            for name in ("fine", "busy", "down", "long", "vague")
        },
    )
    records_df = classify_new_reports(
        warehouse,
        reports_df,
        connect_to_flaky_model,
        UNTHROTTLED_LIMITS,
        calls_per_task=1,
    )
    first_run_notes = dict.fromkeys(["fine.pdf", "busy.pdf"], "first 50000")
    assert get_notes_by_file(records_df) == first_run_notes
    assert dict(
        warehouse.read(FAILED_CALLS).select("source_file", "reason").collect()
    ) == {
        "down.pdf": "TimeoutError('busy')",
        "long.pdf": "ValueError('too long')",
        "vague.pdf": "malformed",
    }

    records_df = classify_new_reports(
        warehouse,
        reports_df,
        lambda: lambda *_: '{"companies": [], "entity_notes": "second"}',
        UNTHROTTLED_LIMITS,
    )
    assert get_notes_by_file(records_df) == first_run_notes | dict.fromkeys(
        ["down.pdf", "long.pdf", "vague.pdf"], "second"
    )
    assert records_df.count() == 5

    records_df = classify_new_reports(
        warehouse,
        documents(spark, {"fine.pdf": "mended"}),
        connect_to_flaky_model,
        UNTHROTTLED_LIMITS,
    )
    assert get_notes_by_file(records_df) == {"fine.pdf": "first 6"}


def test_model_calls_respect_rate_limits(spark):
    limits = RateLimits(
        requests_per_minute=600, characters_per_minute=6000, parallel_calls=1
    )
    reports_df = documents(
        spark, {f"{i}.pdf": "x" * length for i, length in enumerate([1, 30, 1, 30])}
    )
    records_df = classifier.extract_records_with_model(
        reports_df,
        lambda: lambda *request: json.dumps([time.monotonic(), len(request[-1])]),
        limits,
    )
    calls = sorted(json.loads(row.record_json) for row in records_df.collect())
    for (start_time, length), (next_start_time, _) in zip(
        calls, calls[1:], strict=False
    ):
        assert next_start_time - start_time >= {1: 0.1, 30: 0.3}[length] - 0.005


def test_unexpected_model_error_fails_the_job(spark):
    def raise_permission_error(*_):
        raise PermissionError("no access")

    with pytest.raises(PythonException, match="no access"):
        classifier.extract_records_with_model(
            documents(spark, {"a.pdf": "x"}),
            lambda: raise_permission_error,
            UNTHROTTLED_LIMITS,
        ).collect()
