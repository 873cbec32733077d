import random

import pytest
from pyspark.sql import functions as F

from figuremill.llm import ppm
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(("order", "max_broadcast_keys"), [(0, 5), (2, 0), (6, 200)])
def test_scores_match_brute_force_when_keys_exceed_broadcast_limit(
    spark, order, max_broadcast_keys
):
    texts = [
        *(generate_prose(seed, 150) for seed in range(8)),
        generate_prose(0, 50, "bb"),
        *EDGE_CASE_TEXTS,
    ]
    reference_model = brute_force.ReferencePPM(texts[:6], order)
    base_scores = brute_force.unigram_scores(texts, texts[:6])
    scores_df = ppm.score_documents(
        documents(spark, texts), F.col("doc_id") < 6, order, max_broadcast_keys
    )
    assert_same_rows(
        scores_df,
        [
            (doc_id, *base_scores[doc_id], reference_model.score(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_escape_excludes_bytes_seen_in_longer_context(spark):
    counts = {b"ab": 3, b"ac": 1, b"xb": 2, b"xd": 4} | {
        b"a" + bytes([byte]): 0 for byte in range(100, 256)
    }
    counts |= {b"a" + bytes([byte]): 0 for byte in range(98)}
    ngrams_df = make_df(
        spark,
        "key long, uses long, n long",
        [(int.from_bytes(ngram), 1, n) for ngram, n in counts.items()],
    )
    probabilities = {
        row.key.to_bytes(2): 10**row.score
        for row in ppm.score_ngrams(ppm.build_trie(ngrams_df, 1), 1).collect()
    }
    assert probabilities[b"ab"] == pytest.approx(3 / 6)
    assert probabilities[b"ad"] == pytest.approx(2 / 6 * 4 / 7)
    assert probabilities[b"az"] == pytest.approx(2 / 6 * 3 / 7 / 253)
    assert sum(
        probabilities[b"a" + bytes([byte])] for byte in range(256)
    ) == pytest.approx(1)


def test_held_out_prose_scores_much_higher_than_shuffled_characters(spark):
    text = generate_prose("held out", 200)
    texts = [
        text,
        "".join(random.Random(0).sample(text, len(text))),
        *(generate_prose(seed, 300) for seed in range(20)),
    ]
    scores_df = ppm.score_documents(documents(spark, texts), F.col("doc_id") > 1)
    scores_by_id = dict(scores_df.select("doc_id", "score").collect())
    assert scores_by_id[1] < 2 * scores_by_id[0] < 0


def test_empty_training_set_costs_eight_bits_per_byte(spark):
    (row,) = ppm.score_documents(
        documents(spark, ["Ab  c"]), F.lit(None).cast("boolean")
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert 10**-row.score == pytest.approx(256 ** len("ab c $"))


def test_rejects_order_too_large_for_ngram_key(spark):
    with pytest.raises(ValueError, match="order"):
        ppm.train_ppm_weights(documents(spark, []), F.lit(True), 7)
