"""Compare every query with a brute-force reference on generated, edge-case, empty and all-null inputs."""

import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from figuremill.llm import queries, statements
from tests.llm import brute_force
from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows, run_sql


def in_fold(doc_id, n_folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_shards_are_complete_and_balanced_with_contiguous_slots(spark, corpus_dir):
    assignments = queries.balanced_shards(spark, corpus_dir).collect()
    encoded = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in read_table_rows(corpus_dir)
    ]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(i, len(text) + 1, zlib.crc32(text)) for i, text in encoded],
    )
    sizes = [row.size for row in assignments]
    assert {row.shard for row in assignments} <= set(range(8))
    for shard in range(8):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 8) <= max(
            sizes, default=0
        )


def test_partial_match_scores_match_reference_ppm(spark, corpus_dir):
    rows = read_table_rows(corpus_dir)
    training_texts = [text for doc_id, text, *_ in rows if not in_fold(doc_id, 7, 2)]
    model = brute_force.ReferencePPM(training_texts, order=4)
    baselines = brute_force.unigram_scores([row[1] for row in rows], training_texts)
    expected = [
        (row[0], in_fold(row[0], 7, 2), *baseline, model.score(row[1]))
        for row, baseline in zip(rows, baselines, strict=True)
    ]
    assert_same_rows(queries.partial_match_scores(spark, corpus_dir), expected)


def test_finds_all_licence_names(spark, corpus_dir):
    actual = queries.licence_labels(spark, corpus_dir).collect()
    expected = [
        (doc_id, *brute_force.match_licence_names(text))
        for doc_id, text, *_ in read_table_rows(corpus_dir)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_token_counts_match_full_text_tokenization(spark, corpus_dir, encode):
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text, *_ in read_table_rows(corpus_dir)
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus_dir),
        [(*row, row[2] > 2048) for row in sizes],
    )


def test_predicts_known_language_only_for_texts_with_letters(spark, corpus_dir):
    rows = read_table_rows(corpus_dir)
    predictions = queries.predicted_languages(spark, corpus_dir).collect()
    expected = [
        (doc_id, in_fold(doc_id, 5, 0), any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions],
        expected,
    )
    assert {row.lang_pred for row in predictions} <= {row[2] for row in rows} | {"und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_packed_pieces_cover_every_token_once(spark, corpus_dir, encode):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    expected = []
    for doc_id, text, *_ in read_table_rows(corpus_dir):
        ids = [*encode(text), 1]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                    len(ids),
                )
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= 2048
    )
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 + 2


def test_near_duplicates_match_brute_force(spark, corpus_dir):
    expected = brute_force.near_duplicate_groups(read_table_rows(corpus_dir))
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_finds_all_high_confidence_secrets(spark, corpus_dir):
    expected = [
        (doc_id, *brute_force.find_high_confidence_secrets(text))
        for doc_id, text, *_ in read_table_rows(corpus_dir)
    ]
    assert_same_rows(
        [row[:5] for row in queries.secret_spans(spark, corpus_dir).collect()], expected
    )


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir):
    items = [item[:2] for item in read_table_rows(corpus_dir, "benchmark")]
    expected = brute_force.contamination(read_table_rows(corpus_dir), items)
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    columns, expected = run_sql(medium_dir, statement, ["documents", "benchmark"])
    result_df = query(spark, medium_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def test_word_counts_are_exact_and_override_compression_filter(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *brute_force.compute_text_stats(text))
        for doc_id, text, *_ in read_table_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(row.kept and row.base_failed for row in verdicts)
