"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams (n = 1 to 3) in descending order of frequency. The out-of-place
distance between a text and a language sums, over the n-grams in the text's profile, the difference in rank
between the two profiles.
"""

import functools
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from figuremill.llm.frames import with_struct_fields
from figuremill.llm.key_counts import count_partial_keys
from figuremill.llm.texts import SPACE, counts_to_offsets, map_texts
from figuremill.sources.scratch import materialise

UNDETERMINED = "und"
# Prose in a trained language scores about 0.7, or as low as about 0.4 if it is short or mixes languages.
# An unseen language in the same script typically scores 0.2 to 0.35, and random letters up to 0.2.
MIN_SCORE = 0.38
MAX_PROFILE_ENTRIES = 2_000_000
_CODE_POINT_BITS = 21
# N-grams never span words, so long texts are counted in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(r"(?s).{1,131072}[^\W\d_]*")


@dataclass(frozen=True)
class LanguageProfiles:
    """An inverted index of the n-gram ranks of all languages, sorted by n-gram.

    The entries for ``grams[i]`` occupy the slice ``bounds[i]:bounds[i + 1]``. Each entry holds the n-gram's
    rank, which is less than ``size``, in one of the ``languages``.
    """

    size: int
    languages: list[str]
    grams: pd.Index
    bounds: np.ndarray
    entry_language: np.ndarray
    entry_rank: np.ndarray

    def closeness(self, ranked_ngrams: np.ndarray) -> np.ndarray:
        """Return a similarity score per language: 1 minus the out-of-place distance divided by its maximum.

        An n-gram missing from a language gets the maximum penalty, ``size``, so only shared n-grams are read.
        """
        ngram_indices = self.grams.get_indexer(ranked_ngrams)
        ranks = np.flatnonzero(ngram_indices >= 0)
        starts = self.bounds[ngram_indices[ranks]]
        counts = self.bounds[ngram_indices[ranks] + 1] - starts
        entries = np.repeat(
            starts - counts_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        rank_scores = self.size - np.abs(
            self.entry_rank[entries] - np.repeat(ranks, counts)
        )
        return np.bincount(
            self.entry_language[entries], rank_scores, len(self.languages)
        ) / (self.size * len(ngram_indices))


@functools.cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else SPACE for c in characters), np.int64
    )


def _extract_ngrams(text: str) -> np.ndarray:
    """Extract the character n-grams of each space-padded word in a text as packed code points."""
    code_points = _case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != SPACE
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    return np.concatenate(
        [
            code_points[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


def _iter_block_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    return map(_extract_ngrams, _CHUNK_PATTERN.findall(" ".join(texts.to_pylist())))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts."""

    def merge_counts(acc: tuple, chunk_counts: tuple) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.concatenate, zip(acc, chunk_counts, strict=True))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse, counts)

    return functools.reduce(
        merge_counts,
        (
            np.unique(_extract_ngrams(chunk), return_counts=True)
            for chunk in _CHUNK_PATTERN.findall(text or " ")
        ),
    )


def train_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the ``size`` most frequent n-grams across its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Frequency ties
    are broken by n-gram length, then by code point. Counts are pre-aggregated before the shuffle, and each task
    emits only its top ``size`` n-grams per language, so the corpus can be heavily skewed towards one language.
    Raises ``ValueError`` if there are so many languages that the profiles exceed ``MAX_PROFILE_ENTRIES``.
    """
    counts = (
        count_partial_keys(docs, _iter_block_ngrams, F.col("lang"))
        .groupBy("label", "key")
        .agg(F.sum("n").alias("n"))
    )
    rank_col = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("n"), "key")
    )
    top_ngrams = materialise(
        counts.select("label", "key", rank_col.alias("place")).where(
            F.col("place") <= size
        )
    )
    if top_ngrams.count() > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"the profiles have over {MAX_PROFILE_ENTRIES} entries; is lang a language label?"
        )
    entries = top_ngrams.toArrow().sort_by("key")
    languages, entry_language = np.unique(
        entries["label"].to_numpy(), return_inverse=True
    )
    ngrams, n_entries = np.unique(entries["key"].to_numpy(), return_counts=True)
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        size,
        list(languages),
        pd.Index(ngrams),
        counts_to_offsets(n_entries),
        entry_language,
        ranks,
    )


def _predict_language(
    text: str, profiles: LanguageProfiles, min_score: float
) -> tuple[str, float, bool]:
    ngrams, counts = _count_ngrams(text)
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0, len(ngrams) > 0
    scores = profiles.closeness(
        ngrams[np.argsort(-counts, kind="stable")[: profiles.size]]
    )
    best_idx = scores.argmax()
    return profiles.languages[best_idx], scores[best_idx], scores[best_idx] >= min_score


def _language_prediction_column(
    spark: SparkSession, profiles: LanguageProfiles, min_score: float
) -> Column:
    profiles_bc = spark.sparkContext.broadcast(profiles)

    def predict_batch(texts: pa.Array) -> list:
        return list(
            zip(
                *(
                    _predict_language(text, profiles_bc.value, min_score)
                    for text in texts.to_pylist()
                ),
                strict=True,
            )
        )

    return map_texts(predict_batch, "lang_pred string, score double, accepted boolean")


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and an ``accepted`` flag to each row.

    Reads only the text column and requires no shuffle. A text is accepted if it scores at least ``min_score``,
    which excludes gibberish and unrelated languages. Ties are broken by language name. A text that is null or has
    no letters is labelled ``und``, scores 0 and is rejected. If there are no profiles, every text is ``und``, and
    texts with letters are accepted because there is no basis for rejecting them. Duplicate rows get identical
    results, empty input produces empty output, and existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, _language_prediction_column(docs.sparkSession, profiles, min_score)
    )


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`identify_languages` accepts, with their columns unchanged."""
    return docs.where(
        _language_prediction_column(docs.sparkSession, profiles, min_score)["accepted"]
    )
