"""Generate edge-case input tables with many ties, nulls, duplicates and inconsistent spellings.

All data is synthetic, including the malformed JSON and CSV text. Values are sampled from
small pools so that keys collide often.
"""

import csv
import io
import json
import random
from datetime import date, datetime

from figuremill.schemas import EXTRACTION_COLUMNS, NOTE_COLUMNS
from figuremill.vocabulary import METRICS

COMPANIES = [
    "Vela",
    "Vela Ltd",
    "vela",
    "Velum",
    "Old Co",
    "New Co",
    "Ünï \U0001d11e",
    "Ünï \N{FULLWIDTH TILDE}",
    "",
]
QUARTERS = [
    f"Q{quarter} {year}" for year in (2023, 2024, 2025) for quarter in (1, 2, 3, 4)
]
EDGE_CASE_PERIODS = [
    "2025 Q2",
    "Q2 2025 ",
    "Q2 2025\n",
    "q2 2025",
    "FY 2024",
    "Q5 2025",
    "Q1 1999",
    "Q3 0000",
    "",
    None,
]
LABELS = [
    "Closing ARR",
    "closing  arr",
    "Team Size",
    "Cash",
    "Burn for the QUARTER",
    "Cash\N{NO-BREAK SPACE}",
    "Closng AR",
]
RAW_VALUES = [
    "$2M",
    "2.0M",
    "2000k",
    "0.002B",
    "(0.5M)",
    "-0.5M",
    "(0M)",
    "0M",
    "64%",
    "64 %",
    "420 bps",
    "1.2x",
    "1,420",
    "7",
]
EDGE_CASE_VALUES = [
    "$-5M",
    " -5",
    "8,4M",
    "7.3m",
    "5M\n",
    "5% M",
    "(3x)",
    "5M))",
    "n/a",
    ",",
    "",
    "\N{FULLWIDTH DIGIT FIVE}",
    None,
]
LINE_ENDINGS = ["\n"] * 8 + [
    "\r\n",
    "\r",
    "\f",
    "\v",
    "\x1c",
    "\x85",
    "\N{LINE SEPARATOR}",
    " \n\t\n\N{THIN SPACE}",
]
LOAD_TIMESTAMPS = [
    datetime(2025, 12, 28, 23, 59, 59, 999999),
    datetime(2025, 12, 29),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
]
DELIVERY_TIMESTAMPS = [
    datetime(2025, 6, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 2, 30, 0, 1),
]


def report_text(rng, n_lines):
    """Generate report text from a random mix of period, value, label, header and prose lines."""
    line_pools = [
        QUARTERS[-3:],
        RAW_VALUES,
        RAW_VALUES,
        RAW_VALUES
        + [",", "2025", "$-5M", "\N{FULLWIDTH DIGIT FIVE}", "5\N{NO-BREAK SPACE}%"],
        LABELS,
        LABELS + [f"Site {number}" for number in range(25)],
        [
            "Metric",
            "KPI",
            "Share of Book",
            "metric",
            "x" * 59,
            "y" * 60,
            "\U0001d11e" * 59,
            *COMPANIES,
        ],
        [
            "Cash was $2M, not 12.0M or 2.0M5; 1,420 and n/a and (3x) too.",
            "See 7.3m \\E [7].",
        ],
    ]
    return "".join(
        rng.choice(rng.choice(line_pools)) + rng.choice(LINE_ENDINGS)
        for _ in range(n_lines)
    )


def _generate_file_name(rng):
    stem = rng.choice(
        [
            "Vela",
            "Vela",
            "Velum_Ltd",
            "Old_Co",
            "Portfolio_Snapshot",
            "PORTFOLIO-snapshot_Fund",
        ]
    )
    quarter = rng.choice(QUARTERS).replace(" ", "_")
    return rng.choice(
        [f"{stem}_{quarter}.pdf"] * 6
        + [f"{stem}_{quarter}_v2.pdf", f"{stem}.pdf", f"{stem}_{quarter}.PDF"]
    )


def _generate_figures(rng, file_name, company):
    report_quarter = next(
        (quarter for quarter in QUARTERS if quarter.replace(" ", "_") in file_name),
        QUARTERS[0],
    )
    for _ in range(rng.randint(1, 30)):
        row = (
            file_name,
            rng.choice([company] * 20 + [*COMPANIES, None]),
            rng.choice(
                rng.choice(
                    [[report_quarter]] * 5 + [QUARTERS, QUARTERS, EDGE_CASE_PERIODS]
                )
            ),
            rng.choice(
                ["USD", "USD", "GBP", "EUR", "usd", "unknown", "Unknown", "", None]
            ),
            rng.choice([*METRICS, *METRICS, "recognized_revenue", "ARR", "", None]),
            rng.choice([*LABELS, "", None]),
            rng.choice(
                rng.choice(
                    [
                        RAW_VALUES,
                        RAW_VALUES,
                        EDGE_CASE_VALUES,
                        ["2.1M", "2.2M", "1.9M", "900M"],
                    ]
                )
            ),
            rng.choice(["pair"] * 6 + ["value_only", "none", "Pair"]),
            rng.choice([None, None, "", 'say "so",\r\nback\\slash ']),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_timestamped_rows(rng, n_files, timestamps):
    figures, notes = [], []
    for _ in range(n_files):
        file_name, timestamp, company = (
            _generate_file_name(rng),
            rng.choice(timestamps),
            rng.choice(COMPANIES + ["Vela Ltd"] * 8),
        )
        figures += [
            (*row, timestamp) for row in _generate_figures(rng, file_name, company)
        ]
        for note_type in rng.choices(
            ["entity_notes", "entity_notes", "definition_notes", "other"], k=2
        ):
            text = rng.choice(
                [f"{company} was {rng.choice(COMPANIES)}", "", " ", ' a,"b"\r\n\\\rc\n']
            )
            notes.append((file_name, note_type, text, timestamp))
    return figures, notes


def _generate_record_json(rng):
    def generate_metric():
        return {
            "canonical_metric": rng.choice(["arr", "headcount", "cash_balance"]),
            "period": rng.choice([*QUARTERS[-3:], "unknown"]),
            "reported_label": rng.choice([*LABELS, ""]),
            "value_raw": rng.choice(
                RAW_VALUES + EDGE_CASE_VALUES[:-1] + ["420", "\t64%", "\\E"]
            ),
        } | rng.choice([{}, {"notes": None}, {"notes": "a\nb"}, {"page": 3}])

    companies = [
        {
            "company_name": rng.choice(COMPANIES),
            "period": "Q4 2025",
            "currency": rng.choice(["USD", "GBP", ""]),
        }
        | {"metrics": [generate_metric() for _ in range(rng.randint(0, 12))]}
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    text = json.dumps(
        {"companies": companies, "entity_notes": rng.choice([None, "", " ", 'é "x"'])}
    )
    malformed = [
        None,
        text[:-1],
        text.replace('"arr"', '"mrr"'),
        text.replace('"7"', "7"),
        "[]",
    ]
    return rng.choice([text] * 12 + malformed)


def _generate_csv_text(rng, header, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [header, *[row[:-1] for row in rows]]
    )
    text = buffer.getvalue()
    return rng.choice(
        [text] * 4
        + [text.rstrip(), text + "\n\n", text + 'a,"b', text + "a,b\n", "x" + text, ""]
    )


def generate_edge_case_tables(seed):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    raw, notes = _generate_timestamped_rows(
        rng, 110, [datetime(2024, 2, 29), *LOAD_TIMESTAMPS]
    )
    for company, name in (
        ("Gone", "Gone_Q1_2024.pdf"),
        ("Heir", "Heir_Q2_2024.pdf"),
        ("Twin", "Twin_Q3_2024.pdf"),
    ):
        for metric in (
            "recognized_revenue",
            "gross_margin",
            "cash_balance",
            "headcount",
        ):
            raw.append(
                (
                    name,
                    company,
                    "Q1 2024",
                    "USD",
                    metric,
                    "x",
                    "(0)" if company == "Gone" else "0",
                    "pair",
                    None,
                    LOAD_TIMESTAMPS[0],
                )
            )
    for company, values in (
        ("Slip", "1 2 2 3 3 4 12 40"),
        ("Flat", "2 2 2 2 2 2 2 90"),
        ("Short", "1 2 2 3 3 4 90"),
    ):
        for quarter, value in zip(QUARTERS, values.split(), strict=False):
            raw.append(
                (
                    f"{company}.pdf",
                    company,
                    quarter,
                    "USD",
                    "headcount",
                    "x",
                    value,
                    "pair",
                    None,
                    LOAD_TIMESTAMPS[0],
                )
            )
    incoming, incoming_notes = _generate_timestamped_rows(rng, 60, DELIVERY_TIMESTAMPS)
    file_names = sorted({_generate_file_name(rng) for _ in range(70)})

    def generate_pages():
        pages = [report_text(rng, rng.choice([3, 8, 60])) for _ in range(2)]
        return rng.choice([pages] * 8 + [None, [], [None], [None, pages[0], None]])

    page_with_footnotes = (
        "Cash (1)\n5M\nC++\n7\n(1)\n\xa0Less c++.\nPage\n(1) cash (1)s\n(0) x"
    )
    rate_dates = [
        date(1999, 5, 5),
        date(2023, 3, 31),
        date(2023, 4, 1),
        date(2024, 6, 30),
        date(2024, 12, 1),
        date(2101, 1, 1),
    ]
    return {
        "raw_extractions": raw,
        "document_notes": notes,
        "incoming_extractions": incoming,
        "incoming_notes": incoming_notes,
        "report_files": [
            (name, generate_pages(), rng.choice(LOAD_TIMESTAMPS))
            for name in file_names[3:]
        ]
        + [("Notes_Q1_2024.pdf", [page_with_footnotes], LOAD_TIMESTAMPS[0])],
        "extraction_records": [
            (name, _generate_record_json(rng), rng.choice(LOAD_TIMESTAMPS))
            for name in file_names[:-3]
        ],
        "csv_files": [
            (
                f"{n}.csv",
                _generate_csv_text(rng, EXTRACTION_COLUMNS, rng.sample(raw, 3 * n)),
            )
            for n in range(20)
        ]
        + [
            (
                f"notes{n}.csv",
                _generate_csv_text(rng, NOTE_COLUMNS, rng.sample(notes, n)),
            )
            for n in range(10)
        ],
        "entity_map": [
            ("Vela", "Vela Ltd"),
            ("vela", "Vela Ltd"),
            ("Velum", "Vela"),
            ("Old Co", "New Co"),
            ("New Co", "Old Co"),
            ("Into Loop", "Old Co"),
            ("Same", "Same"),
            ("To Same", "Same"),
        ],
        "metric_dictionary": [
            *[
                (metric, "financial", "currency_m")
                for metric in ("recognized_revenue", "arr", "cash_balance")
            ],
            ("monthly_net_burn", None, "currency_m"),
            ("gross_margin", "financial", "pct"),
            ("headcount", "operating", "count"),
            ("ebitda", "financial", None),
            ("bookings", "financial", "currency_m"),
        ],
        "label_aliases": [
            ("closing arr", "arr", 1),
            ("site 1", "arr", 1),
            ("cash", "cash_balance", 2),
            ("Team Size", "headcount", 1),
        ],
        "rename_labels": [
            (name, rng.choice([True, False, None]))
            for name in sorted({note[0] for note in notes})
        ],
        "fx_rates": [
            ("GBP", rate_date, 1.2 + n / 100) for n, rate_date in enumerate(rate_dates)
        ]
        * 2
        + [
            ("EUR", rate_dates[3], 1.1),
            ("EUR", rate_dates[4], None),
            ("USD", rate_dates[1], 2.0),
            ("usd", rate_dates[0], 1.0),
        ],
    }
