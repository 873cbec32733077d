"""Query tests with hand-computed results for fictional companies, one test per error-prone rule."""

from datetime import date, datetime

import pytest

from figuremill.queries import analyses, audits, changes, extraction, handover
from tests.support import assert_same_rows, day, make_figure_row, write_tables

REVENUE = "recognized_revenue"
CASH = "cash_balance"
BURN = "monthly_net_burn"
METRIC_DICTIONARY_ROWS = [
    (metric, "financial", "currency_m") for metric in (REVENUE, "arr", CASH, BURN)
]
METRIC_DICTIONARY_ROWS += [("headcount", "operating", "count")]
SNAPSHOT_FILE = "Portfolio_Snapshot_Q1_2024.pdf"


def make_reported_figure(
    period, value, metric="arr", company="Alder", report=None, **overrides
):
    """Build a figure row from the company's report for the ``report`` quarter, which defaults to ``period``."""
    file_name = f"{company}_{(report or period).replace(' ', '_')}.pdf"
    columns = {
        "file": file_name,
        "company_name": company,
        "period": period,
        "canonical_metric": metric,
    }
    return make_figure_row(value, **columns | overrides)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, raw_rows, **tables):
        return query(
            spark,
            write_tables(
                tmp_path,
                raw_extractions=raw_rows,
                metric_dictionary=METRIC_DICTIONARY_ROWS,
                **tables,
            ),
        )

    return run_query


def test_growth_is_null_when_prior_value_is_missing_or_zero(run):
    values = {
        "Q1 2023": "(2M)",
        "Q2 2023": "0M",
        "Q3 2023": "3M",
        "Q4 2023": "4%",
        "Q1 2024": "1M",
    }
    result_df = run(
        analyses.metric_growth, [make_reported_figure(*item) for item in values.items()]
    )
    assert_same_rows(
        result_df.drop("canonical_company", "canonical_metric"),
        [
            ("Q1 2023", -2.0, None, None, None, None),
            ("Q2 2023", 0.0, -2.0, None, 1.0, None),
            ("Q3 2023", 3.0, 0.0, None, None, None),
            ("Q1 2024", 1.0, None, -2.0, None, 1.5),
        ],
    )


def test_trailing_revenue_window_spans_calendar_quarters_not_rows(run):
    values = {
        "Q3 2023": "1M",
        "Q4 2023": "2M",
        "Q1 2024": "3M",
        "Q2 2024": "4000k",
        "Q4 2024": "5M",
    }
    result_df = run(
        analyses.trailing_year_revenue,
        [make_reported_figure(*item, REVENUE) for item in values.items()],
    )
    assert_same_rows(
        result_df.select("revenue_m", "n_quarters", "trailing_revenue_m"),
        [
            (1.0, 1, None),
            (2.0, 2, None),
            (3.0, 3, None),
            (4.0, 4, 10.0),
            (5.0, 3, None),
        ],
    )


def test_revenue_trend_preserves_gaps_and_requires_four_positive_quarters(run):
    values = {
        "Q4 2023": "1M",
        "Q1 2024": "2M",
        "Q2 2024": "0M",
        "Q3 2024": "8M",
        "Q4 2024": "16M",
    }
    raw_rows = [make_reported_figure(*item, REVENUE) for item in values.items()]
    raw_rows += [
        make_reported_figure(*item, REVENUE, "Birch")
        for item in list(values.items())[:4]
    ]
    assert_same_rows(
        run(analyses.fit_revenue_trend, raw_rows), [("Alder", 4, 2.0, "Q1 2025", 32.0)]
    )


def test_cash_runway_requires_monthly_outflow(run):
    burn_by_period = {
        "Q1 2024": ("(500k)", None),
        "Q2 2024": ("(3M)", "QUARTERLY burn"),
        "Q3 2024": ("1M", "Burn"),
    }
    raw_rows = [
        make_reported_figure(period, value, BURN, reported_label=label)
        for period, (value, label) in burn_by_period.items()
    ]
    raw_rows += [
        make_reported_figure(period, "6M", CASH)
        for period in (*burn_by_period, "Q4 2024")
    ]
    assert_same_rows(
        run(analyses.cash_runway, raw_rows).drop("canonical_company"),
        [
            ("Q1 2024", 6.0, -0.5, False, 12.0),
            ("Q2 2024", 6.0, -3.0, True, None),
            ("Q3 2024", 6.0, 1.0, False, None),
        ],
    )


def test_latest_figure_is_selected_by_period_not_load_time(run):
    raw_rows = [
        make_reported_figure("Q3 2023", "2M"),
        make_reported_figure("Q1 2023", "1M", at=day(9)),
        make_reported_figure("Q2 2024", "40", "headcount"),
    ]
    assert_same_rows(
        run(analyses.latest_company_figures, raw_rows).select(
            "canonical_metric", "period", "value_num", "quarters_stale"
        ),
        [("arr", "Q3 2023", 2.0, 3), ("headcount", "Q2 2024", 40.0, 0)],
    )


def test_outliers_must_exceed_ten_mads_using_lower_median(run):
    quarters = [
        f"Q{quarter} {year}" for year in (2023, 2024) for quarter in (1, 2, 3, 4)
    ]
    headcounts_by_company = {
        "Alder": "19 19 20 20 22 23 30 31",
        "Birch": "5 5 5 5 5 5 5 90",
        "Cedar": "19 19 20 20 22 23 90",
    }
    raw_rows = [
        make_reported_figure(quarter, value, "headcount", company)
        for company, values in headcounts_by_company.items()
        for quarter, value in zip(quarters, values.split(), strict=False)
    ]
    assert_same_rows(
        run(analyses.metric_outliers, raw_rows),
        [("Alder", "Q4 2024", "headcount", 31.0, 20.0, 1.0)],
    )


def test_quarterly_totals_are_grouped_by_currency(run):
    raw_rows = [
        make_reported_figure("Q1 2024", "1M"),
        make_reported_figure("Q1 2024", "7", "headcount", verification="none"),
    ]
    raw_rows += [
        make_reported_figure("Q1 2024", "2M", company=name, currency=code)
        for name, code in (("B", "USD"), ("C", None))
    ]
    raw_rows += [
        make_reported_figure("Q1 2024", "3M", company=name, currency=code)
        for name, code in (("D", "unknown"), ("E", "usd"))
    ]
    assert_same_rows(
        run(analyses.quarterly_totals, raw_rows).drop("period"),
        [
            ("USD", 2, 3, 1, None, 3.0, None, 7.0),
            ("unknown", 2, 2, 0, None, 5.0, None, None),
            ("usd", 1, 1, 0, None, 3.0, None, None),
        ],
    )


def test_tied_peers_share_rank_and_only_monetary_metrics_partition_by_currency(run):
    values = {"A": "9M", "B": "5M", "C": "5.0M", "D": "1M"}
    raw_rows = [
        make_reported_figure("Q1 2024", value, company=name)
        for name, value in values.items()
    ]
    raw_rows += [
        make_reported_figure("Q1 2024", "2M", company="E", currency="GBP"),
        make_reported_figure("Q1 2024", "3", "headcount", "A"),
    ]
    raw_rows += [make_reported_figure("Q1 2024", "4", "headcount", "E", currency="GBP")]
    assert_same_rows(
        run(analyses.peer_ranks, raw_rows).drop(
            "period", "canonical_metric", "value_num"
        ),
        [
            ("A", "USD", 4, 1, 0.75),
            ("B", "USD", 4, 2, 0.25),
            ("C", "USD", 4, 2, 0.25),
            ("D", "USD", 4, 4, 0.0),
            ("E", "GBP", 1, 1, 0.0),
            ("E", "any", 2, 1, 0.5),
            ("A", "any", 2, 2, 0.0),
        ],
    )


def test_usd_conversion_uses_latest_rate_as_of_quarter_end_or_returns_null(run):
    rates = [("GBP", date(2024, 3, 31), 1.25)] * 2 + [
        ("GBP", date(2024, 4, 1), 1.5),
        ("GBP", date(2024, 9, 30), None),
    ]
    raw_rows = [
        make_reported_figure(period, "4M", currency="GBP")
        for period in ("Q4 2023", "Q1 2024", "Q3 2024")
    ]
    raw_rows += [
        make_reported_figure("Q1 2025", "4M"),
        make_reported_figure("Q2 2025", "4M", currency="gbp"),
        make_reported_figure("Q3 2025", "4%"),
    ]
    assert_same_rows(
        run(analyses.fact_in_usd, raw_rows, fx_rates=rates).select(
            "period", "rate_date", "usd_per_unit", "value_usd_m"
        ),
        [
            ("Q4 2023", None, None, None),
            ("Q1 2024", date(2024, 3, 31), 1.25, 5.0),
            ("Q3 2024", date(2024, 4, 1), 1.5, 6.0),
            ("Q1 2025", None, 1.0, 4.0),
            ("Q2 2025", None, None, None),
        ],
    )


def test_label_drift_ignores_case_whitespace_and_comparison_columns(run):
    labels = {
        "Q3 2023": "Exit ARR",
        "Q4 2023": "exit  arr",
        "Q1 2024": None,
        "Q3 2024": "Run-Rate ARR",
    }
    raw_rows = [
        make_reported_figure(period, "1M", reported_label=label)
        for period, label in labels.items()
    ]
    raw_rows.append(
        make_reported_figure("Q2 2024", "1M", report="Q3 2024", reported_label="Other")
    )
    expected = ("Alder", "Q3 2024", "arr", "Q4 2023", "exit  arr", "Run-Rate ARR")
    assert_same_rows(run(analyses.label_drift, raw_rows), [expected])


def test_currency_changes_skip_quarters_with_unknown_currency(run):
    currency_by_period = {
        "Q3 2023": "GBP",
        "Q4 2023": "gbp",
        "Q1 2024": "Unknown",
        "Q2 2024": None,
        "Q3 2024": "EUR",
    }
    raw_rows = [
        make_reported_figure(period, "1M", currency=code)
        for period, code in currency_by_period.items()
    ]
    raw_rows.append(make_reported_figure("Q3 2024", "1M", CASH, currency="sek"))
    assert_same_rows(
        run(analyses.currency_changes, raw_rows),
        [("Alder", "Q3 2024", "Q4 2023", "GBP", "SEK")],
    )


def test_reporting_gaps_fall_between_company_reports_and_count_backfilled_figures(run):
    raw_rows = [
        make_reported_figure("Q3 2023", "1M"),
        make_reported_figure("Q2 2024", "1M"),
        make_reported_figure("Q1 2023", "1M", report="Q3 2023"),
    ]
    raw_rows += [
        make_reported_figure("Q1 2024", "1M", report="Q2 2024"),
        make_reported_figure("Q1 2024", "1M", CASH, file=SNAPSHOT_FILE),
    ]
    assert_same_rows(
        run(analyses.reporting_gaps, raw_rows),
        [("Alder", "Q4 2023", "Q3 2023", 2, 0), ("Alder", "Q1 2024", "Q3 2023", 2, 2)],
    )


def test_restatements_use_only_latest_subsequent_report(run):
    arr_by_report = {
        "Q4 2023": "9M",
        "Q1 2024": "(4M)",
        "Q2 2024": "7M",
        "Q3 2024": "(3M)",
    }
    raw_rows = [
        make_reported_figure("Q1 2024", value, report=report)
        for report, value in arr_by_report.items()
    ]
    reverted_cash_by_report = {"Q1 2024": "1M", "Q2 2024": "2M", "Q3 2024": "1000k"}
    raw_rows += [
        make_reported_figure("Q1 2024", value, CASH, report=report)
        for report, value in reverted_cash_by_report.items()
    ]
    assert_same_rows(
        run(changes.restatement_details, raw_rows),
        [
            (
                "Alder",
                "Q1 2024",
                "arr",
                -4.0,
                "Alder_Q1_2024.pdf",
                -3.0,
                "Alder_Q3_2024.pdf",
                "Q3 2024",
                1.0,
                0.25,
            )
        ],
    )


def test_change_log_compares_each_delivery_with_previous_fact_state(run):
    deliveries = [
        make_reported_figure("Q1 2024", "1M", file=SNAPSHOT_FILE, at=day(1)),
        make_reported_figure("Q1 2024", "2M", at=day(2)),
        make_reported_figure("Q1 2024", "3M", report="Q2 2024", at=day(3)),
        make_reported_figure("Q1 2024", "9M", at=day(4)),
    ]
    change_log_df = run(changes.fact_change_log, [], incoming_extractions=deliveries)
    assert_same_rows(
        change_log_df.select(
            "delivered_at",
            "change_type",
            "old_value",
            "new_value",
            "old_n_sources",
            "new_n_sources",
        ),
        [
            (day(1), "insert", None, 1.0, None, 1),
            (day(2), "value_changed", 1.0, 2.0, 1, 2),
            (day(3), "evidence_added", 2.0, 2.0, 2, 3),
        ],
    )


def test_changed_keys_require_valid_rows_loaded_after_last_build(run):
    raw_rows = [
        make_reported_figure("Q1 2024", "1M", at=day(-5)),
        *[make_reported_figure("Q1 2024", "1M", at=day(0))] * 2,
    ]
    raw_rows += [
        make_reported_figure("Q2 2024", "1M", at=day(-2)),
        make_reported_figure("Q2 2024", "n/a", at=day(1)),
    ]
    raw_rows.append(make_reported_figure("Q3 2024", "1M", at=day(1)))
    assert_same_rows(
        run(changes.touched_keys, raw_rows).drop(
            "canonical_company", "canonical_metric"
        ),
        [("Q1 2024", 2, 3, "replace", day(-2)), ("Q3 2024", 1, 1, "insert", day(-2))],
    )


def test_rename_candidates_require_all_four_comparison_figures_to_match(run):
    figures = {REVENUE: "2M", "gross_margin": "60%", CASH: "5M", "headcount": "40"}

    def make_report_rows(company, quarter, **overrides):
        return [
            make_reported_figure("Q1 2024", value, metric, company, quarter)
            for metric, value in (figures | overrides).items()
        ]

    raw_rows = make_report_rows("Alder", "Q1 2024") + make_report_rows(
        "Birch", "Q2 2024", cash_balance="5000k"
    )
    raw_rows += make_report_rows("Cedar", "Q2 2024", headcount="41")
    assert_same_rows(
        run(changes.rename_candidates, raw_rows), [("Alder", "Birch", 1, "Q1 2024")]
    )


def test_reextraction_diff_uses_latest_delivery_and_counts_duplicates(run):
    raw_rows = [
        make_figure_row("1M"),
        make_figure_row("2M"),
        make_figure_row("2M"),
        make_figure_row(None),
        make_figure_row(file="same.pdf"),
    ]
    incoming_rows = [
        make_figure_row("9M", at=day(1)),
        *(make_figure_row(value, at=day(2)) for value in ("2M", "3M", None)),
    ]
    incoming_rows += [
        make_figure_row(file="same.pdf", at=day(1)),
        make_figure_row(file="new.pdf", at=day(1)),
    ]
    assert_same_rows(
        run(
            handover.reextraction_diff, raw_rows, incoming_extractions=incoming_rows
        ).select("value_raw", "n_stored", "n_delivered"),
        [("1M", 1, 0), ("2M", 2, 1), ("3M", 0, 1)],
    )


def test_filing_delays_count_each_file_once_and_use_lower_median(run):
    load_times = {
        "A": datetime(2024, 3, 29),
        "B": datetime(2024, 4, 1, 23),
        "C": datetime(2024, 4, 10),
        "D": day(-611),
    }
    raw_rows = [
        make_reported_figure("Q1 2024", "n/a", company=name, at=loaded_at)
        for name, loaded_at in load_times.items()
    ]
    raw_rows += [
        make_reported_figure("Q1 2024", "1M", company="A"),
        make_figure_row(file="undated.pdf"),
    ]
    assert_same_rows(
        run(audits.filing_delays, raw_rows), [("Q1 2024", "standalone", 4, 1, 30, 30)]
    )


def test_snapshot_is_compared_only_with_same_quarter_company_reports(run):
    raw_rows = [
        make_reported_figure("Q1 2024", "1M", company=name, file=SNAPSHOT_FILE)
        for name in "AABCD"
    ]
    raw_rows += [
        make_reported_figure("Q1 2024", "1000k", company="A"),
        make_reported_figure("Q1 2024", "2M", company="B"),
    ]
    raw_rows += [make_reported_figure("Q1 2024", "1M", company="C", report="Q2 2024")]
    assert_same_rows(
        run(audits.snapshot_agreement, raw_rows),
        [(SNAPSHOT_FILE, 5, 4, 3, 2, 2 / 3, 1)],
    )


def test_audit_trail_selects_latest_note_and_breaks_ties_lexicographically(run):
    raw_rows = [
        make_reported_figure("Q1 2024", "1M", verification="none"),
        make_reported_figure("Q2 2024", "1M"),
        make_reported_figure("Q3 2024", "1M"),
    ]
    raw_rows.append(make_reported_figure("Q2 2024", "2M", report="Q3 2024"))
    notes = [
        ("Alder_Q1_2024.pdf", "entity_notes", note, day(offset))
        for note, offset in (("a", 0), ("c", 1), ("b", 1))
    ]
    assert_same_rows(
        run(audits.fact_audit_trail, raw_rows, document_notes=notes).select(
            "period", "entity_note", "definition_note"
        ),
        [("Q1 2024", "b", None), ("Q2 2024", None, None)],
    )


def test_quality_scorecard_distinguishes_conflicts_from_restatements(run):
    raw_rows = [
        make_reported_figure("Q1 2024", "1M"),
        make_reported_figure("Q1 2024", "2M", file=SNAPSHOT_FILE),
    ]
    raw_rows += [
        make_reported_figure("Q2 2024", "1M"),
        make_reported_figure("Q2 2024", "2M", report="Q4 2024"),
    ]
    raw_rows += [
        make_reported_figure("Q2 2024", "5%", CASH),
        make_reported_figure(
            "Q3 2024", "1M", report="Q4 2024", verification="value_only"
        ),
    ]
    assert_same_rows(
        run(audits.company_quality_scorecard, raw_rows),
        [("Alder", 4, 3, 1, 0.75, 0.5, 2, 1, 1)],
    )


def test_footnotes_link_to_labels_by_citation_or_whole_word_match(run):
    page_text = "ARR (1)\n1M\nCash\n2M\nGM % (note 12)\n3%\n%\n4\n(1) ARR (1) and  CASH leave\nout fees.\nPage two\n"
    page_text += "(12)\nCashless, in % of sales\n(100) is no marker\n(2) Unrelated."
    result_df = run(
        extraction.link_footnotes, [], report_files=[("a.pdf", [page_text], day(0))]
    )
    first_footnote = "ARR (1) and  CASH leave out fees."
    second_footnote = "Cashless, in % of sales (100) is no marker"
    assert_same_rows(
        result_df.drop("source_file"),
        [
            (9, 1, first_footnote, "arr (1)", "cited"),
            (9, 1, first_footnote, "cash", "named"),
            (12, 12, second_footnote, "gm % (note 12)", "cited"),
            (12, 12, second_footnote, "%", "named"),
            (15, 2, "Unrelated.", None, None),
        ],
    )
