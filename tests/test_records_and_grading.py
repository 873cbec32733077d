import json
import random
import re

from figuremill.operators import grading, mentions, records
from figuremill.vocabulary import METRICS, NOTE_TYPES
from tests.support import day, documents, make_df, collect_rows

CLAIM = {
    "canonical_metric": "arr",
    "period": "Q2 2025",
    "reported_label": "ARR",
    "value_raw": "$9M",
}
COMPANY = {"company_name": "Acme", "period": "Q2 2025", "currency": "USD"}


def make_record_json(*claims, company=COMPANY, **notes):
    return json.dumps({"companies": [company | {"metrics": list(claims)}], **notes})


def check_record_texts(spark, texts):
    return records.check_records(
        make_df(
            spark, "extraction_records", [(*item, day(0)) for item in texts.items()]
        )
    )


def test_validation_assigns_status_by_error_type(spark):
    # The invalid model responses below are synthetic test data.
    valid_json = make_record_json(CLAIM)
    cases = {
        "ok": [
            valid_json,
            f" \n{valid_json}\n",
            '{"companies": []}',
            '{"companies": [], "seal": {"a": 1}, "misfit": 2, "extra": [null]}',
            '{"companies": [], "entity_notes": "a", "entity_notes": "b"}',
            make_record_json(
                CLAIM | {"notes": None, "value_raw": ""}, entity_notes=None
            ),
        ],
        "malformed": [
            None,
            "",
            "null",
            "7",
            '"text"',
            "Sorry, no answer.",
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json + " thanks",
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            valid_json + "]",
            valid_json + ',{"seal":"1"}] {}',
            valid_json.replace('"', "'"),
            '{"companies": [],}',
            '{"companies": [], "x": NaN}',
            '{"companies": [], "x": "line\nbreak"}',
            '{"companies": 3, "x": [}',
        ],
        "bad_shape": [
            "{}",
            '{"Companies": []}',
            '{"companies": null}',
            '{"companies": ""}',
            '{"companies": {}}',
            '{"companies": [null]}',
            '{"companies": [[]]}',
            '{"companies": [], "entity_notes": 5}',
            json.dumps({"companies": [COMPANY]}),
            json.dumps({"companies": [COMPANY | {"metrics": CLAIM}]}),
            make_record_json(None),
            make_record_json("arr"),
            make_record_json(CLAIM | {"value_raw": 9}),
            make_record_json(CLAIM | {"period": None}),
            make_record_json(CLAIM | {"notes": ["a"]}),
            make_record_json(CLAIM, company=COMPANY | {"currency": True}),
            make_record_json(
                CLAIM | {"canonical_metric": "mrr"}, CLAIM | {"value_raw": {}}
            ),
        ],
        "unknown_metric": [
            make_record_json(CLAIM, CLAIM | {"canonical_metric": "ARR"})
        ],
    }
    texts = {
        f"{status} {n}": text
        for status, group in cases.items()
        for n, text in enumerate(group)
    }
    statuses = dict(
        check_record_texts(spark, texts).select("source_file", "status").collect()
    )
    assert statuses == {name: name.split()[0] for name in texts}


def reference_record_status(text):
    def matches_schema(obj, required_fields, optional_fields=(), list_field=None):
        return (
            isinstance(obj, dict)
            and all(isinstance(obj.get(name), str) for name in required_fields)
            and all(isinstance(obj.get(name), str | None) for name in optional_fields)
            and (list_field is None or isinstance(obj.get(list_field), list))
        )

    try:
        parsed = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    if not matches_schema(parsed, [], NOTE_TYPES, "companies"):
        return "bad_shape"
    if not all(
        matches_schema(company, COMPANY, list_field="metrics")
        for company in parsed["companies"]
    ):
        return "bad_shape"
    claims = [claim for company in parsed["companies"] for claim in company["metrics"]]
    if not all(matches_schema(claim, CLAIM, ["notes"]) for claim in claims):
        return "bad_shape"
    return (
        "ok"
        if all(claim["canonical_metric"] in METRICS for claim in claims)
        else "unknown_metric"
    )


def test_fuzzed_record_statuses_match_python_reference(spark):
    # Generate synthetic corruption by deleting, replacing or inserting tokens in a valid record.
    rng = random.Random(9)
    tokens = re.findall(
        r'"[^"]*"|\w+|\S',
        make_record_json(CLAIM, CLAIM | {"notes": None}, entity_notes="x", extra=[1]),
    )
    token_pool = [
        *tokens,
        *'{}[],:"\\ \t\f',
        "[]",
        "{}",
        '""',
        "-1.5e3",
        "01",
        "true",
        '"\\u00e9"',
        '"\\x"',
        '{"a":[{}]}',
    ]
    texts = set()
    while len(texts) < 20_000:
        mutated = list(tokens)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randint(0, len(mutated))
            mutated[pos : pos + rng.choice([0, 1, 1, 1, 4, 18])] = rng.choices(
                token_pool, k=rng.choice([0, 1, 1])
            )
        texts.add("".join(mutated))
    expected = {text: reference_record_status(text) for text in texts}
    assert set(expected.values()) == {"ok", "malformed", "bad_shape", "unknown_metric"}
    statuses = (
        check_record_texts(spark, {text: text for text in texts})
        .select("source_file", "status")
        .collect()
    )
    assert [
        (text, status) for text, status in statuses if status != expected[text]
    ] == []


def test_claims_are_graded_against_their_source_document(spark):
    reports_df = documents(
        spark,
        {
            "a.pdf": "Q2 2025\nClosing  ARR\n$9 M\nClosing ARR\n$9M",
            "b.pdf": "Nothing here.",
        },
    )
    claims = [
        CLAIM | {"reported_label": " closing arr"},
        CLAIM,
        CLAIM | {"period": "Q1 2025"},
        CLAIM | {"value_raw": "9M"},
        CLAIM | {"value_raw": "$9m"},
    ]
    checked_df = check_record_texts(
        spark,
        {
            "a.pdf": make_record_json(*claims),
            "b.pdf": make_record_json(CLAIM),
            "c.pdf": make_record_json(CLAIM),
        },
    )
    graded_df = grading.grade_reports(reports_df, checked_df).orderBy(
        "source_file", "claim_no"
    )
    assert [row.verification for row in graded_df.collect()] == [
        "pair",
        "value_only",
        "none",
        "none",
        "none",
        "none",
    ]


def test_unverified_values_match_only_at_number_boundaries(spark):
    text = "We had 1,420 users and 142 staff.\nSales were $18.4M, or (8.4M) net.\n142 again, 142; n/a (a+b)."
    expected = {
        "142": (2, 1),
        "420": (1, 1),
        "42": (0, None),
        "8.4 M": (1, 2),
        "$18.": (0, None),
        "(8.4M)": (1, 2),
        "n/a": (1, 3),
        "(a+b)": (1, 3),
        " ": (0, None),
    }
    reports_df = documents(spark, {"a.pdf": text})
    checked_df = check_record_texts(
        spark,
        {
            "a.pdf": make_record_json(
                *[CLAIM | {"value_raw": value} for value in expected]
            )
        },
    )
    mentions_df = mentions.locate_unverified(
        grading.grade_reports(reports_df, checked_df), reports_df
    )
    assert {
        row[0]: row[1:]
        for row in collect_rows(
            mentions_df.select("value_raw", "n_mentions", "line_no")
        )
    } == expected
