"""Tests for secret detection and redaction. All credentials in this module are fake."""

import random
import re
import string
import time

from figuremill.llm.queries import secret_spans
from figuremill.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id long, text string, project string, team string"


def make_fake_secret(
    prefix, seed, length=36, alphabet=string.ascii_letters + string.digits
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def test_high_confidence_rules_match_reference_regexes(spark):
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "toKen",
        "secret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "é🙂",
    ]
    fragments += ["\n", "abcde", "AKIA", "ABCD1234", "0123456789ab", "x"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    spans_by_doc = [[] for _ in texts]
    for row in (
        find_secrets(documents(spark, texts), "doc_id", "source")
        .orderBy("start", "rule_no")
        .collect()
    ):
        spans_by_doc[row.doc_id].append(f"{row.kind}:{row.start}:{row.end}")
    expected = [brute_force.find_high_confidence_secrets(text) for text in texts]
    assert [brute_force.sha256(",".join(spans)) for spans in spans_by_doc] == [
        row[3] for row in expected
    ]
    assert all(any(row[kind] for row in expected) for kind in range(3))


def test_rows_with_null_or_duplicate_ids_keep_separate_spans(spark, tmp_path):
    texts = [
        make_fake_secret("token=", 1),
        make_fake_secret("see AKIA", 2, 16, string.ascii_uppercase),
        "clean",
        None,
    ]
    rows = [(doc_id, text) for doc_id in (None, 7, 7) for text in texts]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = secret_spans(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(i, *brute_force.find_high_confidence_secrets(text)) for i, text in rows],
    )


def test_owner_count_distinguishes_examples_from_leaks(spark):
    example_token, leaked_token, forked_token = (
        make_fake_secret("ghp_", seed) for seed in range(3)
    )
    rows = [(n, f"use {example_token}", "docs", f"team{n}") for n in range(5)]
    rows += [
        (100 + n, f"{leaked_token} {leaked_token}", f"project{n % 50}", "careless")
        for n in range(300)
    ]
    rows += [
        (500 + n, forked_token, None, team)
        for n, team in enumerate(["one", "two", None, None])
    ]
    rows += [
        (600, "password = 'changeme'", "app", "one"),
        (601, "ghp_" + "z" * 36, "app", "one"),
    ]
    findings_df = find_secrets(make_df(spark, SCHEMA, rows), "project", "team")
    assert_same_rows(
        findings_df.groupBy(
            "n_repositories", "n_owners", "verdict", "reported"
        ).count(),
        [
            (5, 5, "example", False, 5),
            (50, 1, "live", True, 600),
            (3, 3, "live", True, 4),
            (1, 1, "placeholder", True, 1),
            (1, 1, "placeholder", False, 1),
        ],
    )


def test_redaction_replaces_only_secret_values(spark):
    hex_key = make_fake_secret("", 1, 40, "0123456789abcdef")
    pem_body = make_fake_secret("", 2, 64)
    cases = {
        f'🙂 token = "{hex_key}" and {hex_key}.': '🙂 token = "<SECRET>" and <SECRET>.',
        "secret: your_key_here": "secret: <EXAMPLE>",
        f"Authorization: Bearer {make_fake_secret('eyJ', 3, 12)}.{make_fake_secret('eyJ', 4)}": "Authorization: Bearer <SECRET>",
        f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END": "-----BEGIN PRIVATE KEY-----<SECRET>-----END",
        "a token: of thanks": "a token: of thanks",
        "": "",
        None: None,
    }
    docs_df = make_df(
        spark,
        SCHEMA,
        [(doc_id, text, "app", "one") for text in cases for doc_id in (1, 1, None)],
    )
    redacted_df = redact_secrets(docs_df, "project", "team")
    assert_same_rows(
        redacted_df,
        [
            (doc_id, text, "app", "one")
            for text in cases.values()
            for doc_id in (1, 1, None)
        ],
    )
    assert find_secrets(redacted_df, "project", "team").isEmpty()


def test_redacts_jwt_regardless_of_header_length(spark):
    tokens = [
        f"{make_fake_secret('eyJ', 1, n)}.{make_fake_secret('eyJ', 2)}.{make_fake_secret('', 3)}"
        for n in (8, 512, 513, 6000)
    ]
    docs_df = documents(spark, [f"see {token} here" for token in tokens])
    findings_df = (
        find_secrets(docs_df, "doc_id", "source")
        .filter("reported")
        .select("doc_id", "kind", "start", "end")
    )
    assert_same_rows(
        findings_df,
        [(doc_id, "jwt", 4, 4 + len(token)) for doc_id, token in enumerate(tokens)],
    )
    assert [
        row.text for row in redact_secrets(docs_df, "doc_id", "source").collect()
    ] == ["see <SECRET> here"] * 4


def test_jwt_spans_match_reference_regex(spark):
    fragments = ["eyJ", "-eyJ", ".eyJ", ".", "-", "_", " ", "é", "Zm9vYmFy", "Q" * 300]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1000)]
    jwt_pattern = re.compile(r"\beyJ[\w-]{8,}\.eyJ[\w.-]{24,}", re.ASCII)
    expected = [
        (doc_id, *match.span())
        for doc_id, text in enumerate(texts)
        for match in jwt_pattern.finditer(text)
    ]
    findings_df = find_secrets(documents(spark, texts), "doc_id", "source").select(
        "doc_id", "start", "end"
    )
    assert len(expected) > 100
    assert_same_rows(findings_df, expected)


def test_skips_jwt_headers_without_payload_in_linear_time(spark):
    jwt_prefixes = "eyJ-" * 250_000
    token = f"{make_fake_secret('eyJ', 1, 600)}.{make_fake_secret('eyJ', 2)}"
    start_time = time.monotonic()
    findings = find_secrets(
        documents(spark, [f"{jwt_prefixes}.x.{token}"]), "doc_id", "source"
    ).collect()
    assert time.monotonic() - start_time < 60
    assert [(row.kind, row.end - row.start) for row in findings] == [
        ("jwt", len(token))
    ]
