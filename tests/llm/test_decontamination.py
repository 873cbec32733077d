import random

import numpy as np
import pyarrow as pa
import pytest

from figuremill.llm import decontamination, frames
from figuremill.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from figuremill.llm.texts import ALPHANUMERIC_RULE, TokenisedBlock
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, make_df

ITEM_SCHEMA = "item_id long, text string"


def test_winnowing_selects_rightmost_minimum_hash_per_window():
    block = TokenisedBlock(
        pa.array([generate_prose(1, 3000) + " a" * 30]), ALPHANUMERIC_RULE
    )
    hashes = block.gram_hashes(8)
    starts = np.flatnonzero(block.remaining >= 13)
    expected_positions = [
        min(range(start, start + 6), key=lambda pos: (hashes[pos], -pos))
        for start in starts
    ]
    fingerprints, first, last = winnow(block, starts, 13, 8)
    assert (
        fingerprints.tolist()
        == hashes[sorted(set(expected_positions))].view(np.int64).tolist()
    )
    assert (
        np.repeat(sorted(set(expected_positions)), last - first + 1).tolist()
        == expected_positions
    )
    assert len(fingerprints) / len(starts) == pytest.approx(2 / 7, rel=0.1)


@pytest.mark.parametrize(
    ("gram_words", "sieve_bits"), [(1, 2**27), (8, 64), (13, 2**27)]
)
def test_contamination_matches_brute_force_on_two_word_vocabulary(
    spark, monkeypatch, gram_words, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(gram_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(150)]
    benchmark_items = [
        (n % 35, "-".join(rng.choices("AB", k=rng.randrange(7, 30)))) for n in range(40)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        make_df(spark, ITEM_SCHEMA, benchmark_items),
        OverlapConfig(gram_words=gram_words),
    )
    digest_expr = "sha2(array_join(item_ids, ','), 256)"
    result_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "size(item_ids)", digest_expr, "contaminated"
    )
    assert_same_rows(result_df, brute_force.contamination(rows, benchmark_items))


def test_merges_spans_and_flags_overlap_of_at_least_five_percent(spark):
    item_words = [f"q{n}" for n in range(30)]
    texts = [
        " ".join(["x", *item_words[:20], "x", *item_words[5:18], *item_words[:13]]),
        " ".join(item_words[:12]),
        " ".join(item_words[:13] + ["x"] * 247),
        " ".join(item_words[:13] + ["x"] * 248),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, [(1, " ".join(item_words))]),
    ).orderBy("doc_id")
    assert [(row.spans, row.contaminated) for row in result_df.collect()] == [
        ([(1, 21), (22, 48)], True),
        ([], False),
        ([(0, 13)], True),
        ([(0, 13)], False),
    ]


def test_fully_contaminated_long_text_yields_single_span(spark):
    (row,) = find_contamination(
        documents(spark, ["a\n" * 100_000]),
        make_df(spark, ITEM_SCHEMA, [(1, "a " * 20)]),
    ).collect()
    assert (row.spans, row.n_hit, row.item_ids) == ([(0, 100_000)], 100_000, ["1"])


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = [
        (doc_id, text)
        for doc_id in (1, 1, None)
        for text in ("The Answer!", "clean", None)
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, [(1, "the answer")])
    )
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] != "The Answer!"],
    )
