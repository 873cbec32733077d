"""Tests for the quality filter. The low-quality texts in this module are synthetic."""

import base64
import random
import string

import pytest
import zstandard

from figuremill.llm import queries
from figuremill.llm.quality import CompressionBand, evaluate_quality
from tests.llm.corpus import documents, generate_prose, read_table_rows


def run_quality_filter(spark, texts, **options):
    return (
        evaluate_quality(documents(spark, texts), **options).orderBy("doc_id").collect()
    )


def generate_base64_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def generate_path_listing(n_words):
    return " ".join(f"catalogue/products/item-{n:05}.html" for n in range(n_words))


def test_assigns_rejection_reason_for_each_low_quality_type(spark):
    expected_reasons = {
        generate_prose(1, 50): None,
        generate_prose(2, 20_000): None,
        generate_prose(3, 49): "too_short",
        generate_prose(4, 30) * 3: "repeated_words",
        generate_path_listing(300): "repetitive",
        generate_base64_text(300): "incompressible",
        f"{generate_base64_text(400)} {generate_path_listing(250)}": "junk_chunks",
    }
    results = [
        (row.reason, row.kept)
        for row in run_quality_filter(spark, list(expected_reasons))
    ]
    assert results == [(reason, reason is None) for reason in expected_reasons.values()]


def test_compression_bounds_are_interpolated_on_log_length(spark):
    texts = [generate_prose(1, 3000)[:size] for size in (10, 100, 1000, 10_000, 15_000)]
    rows = run_quality_filter(
        spark,
        texts,
        bands=[CompressionBand(10_000, 0.1, 0.5), CompressionBand(100, 0.3, 0.9)],
    )
    assert [row.lowest for row in rows] == pytest.approx([0.3, 0.3, 0.2, 0.1, 0.1])
    assert [row.highest for row in rows] == pytest.approx([0.9, 0.9, 0.7, 0.5, 0.5])
    compressor = zstandard.ZstdCompressor(write_content_size=False)
    assert [row.ratio for row in rows] == [
        len(compressor.compress(text.encode())) / len(text) for text in texts
    ]


def test_compression_bounds_are_inclusive(spark):
    (row,) = run_quality_filter(spark, [generate_prose(1, 100)])
    assert run_quality_filter(
        spark,
        [generate_prose(1, 100)],
        bands=[CompressionBand(1, row.ratio, row.ratio)],
    )[0].kept


def test_compression_filter_keeps_documents_labelled_high_quality(spark, medium_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality, _ in read_table_rows(medium_dir, "labels")
        if quality
    }
    results = (
        queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed").collect()
    )
    assert len(high_quality_ids) > 200 and all(
        row.kept for row in results if row.doc_id in high_quality_ids
    )


def test_rejects_documents_labelled_low_quality(spark, medium_dir):
    low_quality_ids = {
        doc_id
        for doc_id, quality, _ in read_table_rows(medium_dir, "labels")
        if quality == 0
    }
    results = (
        queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed").collect()
    )
    reasons = [row.reason for row in results if row.doc_id in low_quality_ids]
    assert len(reasons) > 20 and all(reasons)
    assert reasons.count("repetitive") > len(reasons) / 2


def test_rejects_random_words_and_keeps_prose_in_rare_script(spark, medium_dir):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(3000)
    ]
    texts = [
        generate_prose(1, 300, "cc"),
        *(" ".join(words[:n_words]) for n_words in (200, 300, 1000, 3000)),
    ]
    rows = run_quality_filter(
        spark, texts + [row[1] for row in read_table_rows(medium_dir)]
    )
    assert [row.kept for row in rows[: len(texts)]] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_many_near_duplicates_do_not_skew_compression_bounds(spark, medium_dir):
    texts = [generate_prose(1, 300), *(row[1] for row in read_table_rows(medium_dir))]
    baseline = run_quality_filter(spark, texts)[0]
    with_duplicates = run_quality_filter(
        spark, texts + [f"{texts[0]} {n}" for n in range(2000)]
    )[0]
    assert (with_duplicates.lowest, with_duplicates.highest) == pytest.approx(
        (baseline.lowest, baseline.highest), abs=0.01
    )
    assert with_duplicates.reason == "repetitive"
