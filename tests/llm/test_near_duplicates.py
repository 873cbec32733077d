import random

import numpy as np
import pytest

from figuremill.llm import hyperminhash, near_duplicates
from figuremill.llm.near_duplicates import SimilarityConfig
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, make_df, collect_rows


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_borderline_texts():
    """Return clusters and chains near the similarity threshold, texts sharing a passage, and very short texts."""
    texts = [
        apply_random_edits(generate_prose(cluster, 120), (cluster + 1) * 100 + n, n % 5)
        for cluster in range(4)
        for n in range(30)
    ]
    texts += [
        " ".join(generate_prose("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [
        f"{generate_prose('passage', 80)} {generate_prose(1000 + n, 5 + n % 40)}"
        for n in range(80)
    ]
    texts += [
        " ".join(generate_prose(2000 + n // 4, 9).split()[: 6 + n % 4])
        for n in range(40)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``_confirm`` call."""
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


@pytest.mark.parametrize("small_bucket", [0, 16, 1000])
def test_groups_match_brute_force_for_any_small_bucket_threshold(spark, small_bucket):
    texts = make_borderline_texts()
    groups_df = near_duplicates.find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(small_bucket=small_bucket)
    )
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(list(enumerate(texts)))
    )


def test_prefix_filter_finds_all_similar_pairs_across_groups(spark):
    rows = list(enumerate(make_borderline_texts()))
    nodes = [
        (node, node % 7, len(brute_force.shingles(text)), text) for node, text in rows
    ]
    nodes = make_df(spark, "node long, group long, n_shingles long, text string", nodes)
    pairs = {
        tuple(sorted(pair))
        for pair in near_duplicates.find_prefix_filter_pairs(
            nodes, SimilarityConfig()
        ).collect()
    }
    assert {
        (a, b) for a, b in brute_force.similar_pairs(rows) if a % 7 != b % 7
    } <= pairs
    assert all(a % 7 != b % 7 for a, b in pairs)


def test_large_clusters_and_shared_passages_need_few_comparisons(spark, compared):
    texts = [
        apply_random_edits(generate_prose("family", 150), n, 1) for n in range(2000)
    ] + [generate_prose("copied", 80)] * 2000
    texts += [
        f"{generate_prose('passage', 100)} {generate_prose(n, 25 + n % 30)}"
        for n in range(2000)
    ]
    groups_df = near_duplicates.find_near_duplicate_groups(documents(spark, texts))
    expected = [(n, n if n >= 4000 else n // 2000 * 2000) for n in range(6000)]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
    assert sum(compared) < 4 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(105)]
    texts = [
        " ".join(words[:79]),
        " ".join(words[:104]).upper(),
        " x".join(words[:78]),
        " x".join(words[:104]),
    ]
    groups_df = near_duplicates.find_near_duplicate_groups(documents(spark, texts))
    assert_same_rows(
        groups_df,
        [(0, 75, 0, True), (1, 100, 0, False), (2, 74, 2, True), (3, 100, 3, True)],
    )


def test_keeps_one_row_per_duplicate_id_and_all_null_id_rows(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "B"),
        (3, None),
        (3, None),
        (4, None),
        (None, "b"),
        (None, "b"),
    ]
    deduplicated_rows = collect_rows(
        near_duplicates.drop_near_duplicates(documents(spark, rows)).select(
            "doc_id", "text"
        )
    )
    assert_same_rows(
        deduplicated_rows, [(1, "a"), (3, None), (4, None), (None, "b"), (None, "b")]
    )


def test_register_stores_leading_zeros_and_mantissa_of_minimum_hash():
    min_hash = 0b1_1010101010_111 << 25
    (registers,) = hyperminhash.compute_registers(
        [np.array([5 << 57 | min_hash, 5 << 57 | 2 * min_hash], np.uint64)]
    )
    assert registers[5] == 3 << 10 | 0b1010101010
    assert set(np.delete(registers, 5)) == {registers[5] | hyperminhash.BORROWED_FLAG}


@pytest.mark.parametrize(
    ("size", "n_shared"), [(14, 12), (700, 600), (3000, 1000), (1000, 0)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, n_shared):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (2000, 2 * size - n_shared), np.uint64
    )
    a, b = (
        hyperminhash.compute_registers(list(hash_sets))
        for hash_sets in (hashes[:, :size], hashes[:, -size:])
    )
    estimates, _ = hyperminhash.estimate_jaccard(
        a, b, np.full(2000, size), np.full(2000, size)
    )
    assert abs(
        estimates.mean() - n_shared / hashes.shape[1]
    ) < 4 * estimates.std() / np.sqrt(2000)
