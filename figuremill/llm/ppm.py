"""Language-model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat's method C).

Each byte is predicted from the longest preceding context in which it was seen during training. Every longer
context emits an escape, whose count is the number of distinct bytes seen in that context, and excludes those
bytes from shorter contexts. The model is static after training, so the cost of a byte depends only on the
n-gram ending at that byte and is computed once per distinct n-gram.

The trie is stored as a DataFrame. Each n-gram is packed into an integer, with the predicted byte least significant.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.llm.key_counts import (
    MAX_BROADCAST_KEYS,
    KeyWeights,
    sum_weights,
    count_training_keys,
)
from figuremill.llm.texts import (
    SPACE,
    WHITESPACE_RULE,
    TokenisedBlock,
    counts_to_offsets,
)
from figuremill.sources.scratch import materialise

MAX_ORDER = 6
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its first byte.
BOUNDARY = 0xFF
_END_TOKEN = 0


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenisedBlock(texts, WHITESPACE_RULE)
    data = np.frombuffer(words.data, np.uint8)
    normalised = data[1:][(data[1:] != SPACE) | (data[:-1] != SPACE)]
    text_offsets = counts_to_offsets(words.lengths + 1)[words.bounds]
    stream = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(normalised, text_offsets[1:], BOUNDARY)]
    )
    ngram_mask = 256 ** (order + 1) - 1
    ngrams = np.ndarray(len(stream) - 7, ">i8", stream, strides=1) & ngram_mask
    ngram_offsets = text_offsets + np.arange(len(text_offsets))
    for pos in range(order):
        ngrams[ngram_offsets[:-1][np.diff(ngram_offsets) > pos] + pos] |= ngram_mask - (
            256 ** (pos + 1) - 1
        )
    return ngrams, ngram_offsets


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenisedBlock(texts, WHITESPACE_RULE)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each row by ``depth``, setting ``gram`` to the key's last byte plus ``depth`` bytes of context."""
    by_depth = ngrams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    return by_depth.withColumn("gram", F.expr("key & (shiftleft(256L, 8 * depth) - 1)"))


def build_trie(ngrams: DataFrame, order: int) -> DataFrame:
    """Build a node per ``depth`` and ``gram`` from the ``uses`` and training count ``n`` of full-length n-grams.

    Each node also has its context's ``total`` count, the escape count ``escapes``, and ``excludes``, the count
    that an escape removes from the next shorter context. No join key or window partition has more than 256 rows.
    """
    nodes = (
        _with_suffixes(ngrams, order)
        .groupBy("depth", "gram")
        .agg(*(F.sum(c).alias(c) for c in ("uses", "n")))
    )
    nodes = materialise(nodes)
    suffix_counts = nodes.selectExpr(
        "depth + 1 AS depth", "gram AS suffix", "n AS suffix_n"
    )
    nodes_with_suffix = nodes.withColumn(
        "suffix", F.expr("gram & (shiftleft(1L, 8 * depth) - 1)")
    )
    context_window = Window.partitionBy("depth", F.shiftright("gram", 8))
    is_seen = F.col("n") > 0
    return nodes_with_suffix.join(suffix_counts, ["depth", "suffix"], "left").select(
        *nodes.columns,
        F.sum("n").over(context_window).alias("total"),
        F.count_if(is_seen).over(context_window).alias("escapes"),
        F.zeroifnull(
            F.sum(F.when(is_seen, F.col("suffix_n"))).over(context_window)
        ).alias("excludes"),
    )


def score_ngrams(trie: DataFrame, order: int) -> DataFrame:
    """Return each full-length n-gram's ``key``, ``uses`` and ``score``, the log10 probability of its last byte."""
    leaves = trie.filter(F.col("depth") == order).withColumnRenamed("gram", "key")
    seen_scores = leaves.filter("n > 0").selectExpr(
        "key", "uses", "log10(n / (total + escapes)) AS score"
    )

    # A byte seen after a context is also seen after its suffixes, so exclusion only needs the next longer context.
    backoff_window = Window.partitionBy("key").orderBy(F.desc("depth"))
    backoff_steps = (
        _with_suffixes(leaves.filter("n = 0").select("key", "uses"), order)
        .join(trie.drop("uses"), ["depth", "gram"])
        .withColumns(
            {
                "excluded": F.lag("excludes", 1, 0).over(backoff_window),
                "coded": F.lag("n", 1, 0).over(backoff_window) > 0,
            }
        )
        .filter("NOT coded")
    )
    context_score = F.expr(
        "if(total = 0, 0D, log10(if(n > 0, n, escapes) / (total - excluded + escapes)))"
    )
    unseen_byte_score = F.expr("if(depth = 0 AND n = 0, -log10(256 - escapes), 0D)")
    return seen_scores.union(
        backoff_steps.groupBy("key", "uses").agg(
            F.sum(context_score + unseen_byte_score)
        )
    )


def train_ppm_weights(docs: DataFrame, is_training: Column, order: int) -> KeyWeights:
    """Fit a PPM model with ``order`` bytes of context on the training rows and score every n-gram in ``docs``."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    extract_keys = partial(_extract_byte_ngrams, order=order)
    trie = materialise(
        build_trie(count_training_keys(docs, extract_keys, is_training), order)
    )
    return KeyWeights(extract_keys, materialise(score_ngrams(trie, order)))


def train_unigram_weights(docs: DataFrame, is_training: Column) -> KeyWeights:
    """Fit the baseline unigram model with add-one smoothing. Words are identified by 64-bit hashes."""
    counts = materialise(count_training_keys(docs, _hash_tokens, is_training))
    n_train_tokens, vocabulary_size = counts.agg(
        F.zeroifnull(F.sum("n")), F.count_if(F.col("n") > 0)
    ).first()
    weights = counts.select(
        "key",
        "uses",
        F.lit(1).cast("long").alias("n_tokens"),
        (F.col("n") > 0).cast("long").alias("n_known"),
        # Store the training token count on the end token, which occurs exactly once per text.
        ((F.col("key") == _END_TOKEN).cast("long") * n_train_tokens).alias(
            "train_tokens"
        ),
        F.log10((F.col("n") + 1) / (n_train_tokens + vocabulary_size + 1)).alias(
            "base_score"
        ),
    )
    return KeyWeights(_hash_tokens, weights)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Each text is modelled as its words, with A to Z lowercased and one space after each word, followed by an
    end token. Returns ``doc_id`` and:

    - ``score``: the log10 probability of those bytes; multiply by -log2(10) for the code length in bits;
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (the training set's token count).

    A null or empty text contains only the end token. A null ``is_training`` is treated as false, and without
    training rows all 256 bytes are equally likely. Rows are counted and scored independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    models = [
        train_unigram_weights(docs, is_training),
        train_ppm_weights(docs, is_training, order),
    ]
    return sum_weights(docs, models, max_broadcast_keys)
