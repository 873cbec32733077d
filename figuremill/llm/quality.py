"""Text quality filters: repetitive text compresses unusually well, and encoded or random data unusually poorly.

Longer prose compresses better, so the band of acceptable compression ratios depends on text length. The band is
applied to both the whole text and each chunk, since a mix of repetitive and random data can average to a normal
ratio. Low-quality text is often within a tenth of the ratio of prose, which is less than the variation between
corpora and scripts, so the bands are fitted to the corpus.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.llm.frames import with_struct_fields
from figuremill.llm.texts import (
    CASED_WHITESPACE_RULE,
    TokenisedBlock,
    counts_to_offsets,
    map_texts,
    to_utf8_bytes,
)


class CompressionBand(NamedTuple):
    """The range of acceptable compression ratios (compressed / original size) for prose of length ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


# Bounds for Zstandard level 3, interpolated on log length and clamped outside the listed range. A frame adds
# nine bytes of overhead, so very short texts expand and can't be classified as incompressible.
# These defaults are wide enough for any script and apply where a corpus has too few texts to fit narrower bands.
DEFAULT_BANDS = (
    CompressionBand(1, 0.50, 10.0),
    CompressionBand(64, 0.45, 1.25),
    CompressionBand(256, 0.35, 0.98),
    CompressionBand(512, 0.30, 0.85),
    CompressionBand(1024, 0.26, 0.76),
    CompressionBand(4096, 0.20, 0.66),
    CompressionBand(16384, 0.15, 0.59),
    CompressionBand(65536, 0.12, 0.56),
    CompressionBand(1048576, 0.08, 0.55),
)
SYMBOLS = b"#*$%&|<>"
_COMPRESSION_LEVEL = 3
# UTF-8 bytes per character are used as a proxy for the script.
_UTF8_WIDTHS = range(1, 5)
_MIN_TEXTS_PER_BAND = 30
# Fitted bounds are this many standard deviations from the median, with a minimum margin as a fraction of the
# median: long texts vary less within a language than across languages, and names, numbers and quotations raise
# the ratio of valid prose.
_DEVIATIONS_BELOW, _DEVIATIONS_ABOVE = 3, 5
_MIN_MARGIN_BELOW, _MIN_MARGIN_ABOVE = 0.08, 0.15
_IQR_PER_STDDEV = 1.349
_WORD_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_RATIO_FIELDS = "ratio double, lowest double, highest double, repetitive_share double, incompressible_share double"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_WORD_BYTES = b" \t\n\v\f\r" + _CONTINUATION_BYTES


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(texts: pa.Array) -> list:
    words = TokenisedBlock(texts, CASED_WHITESPACE_RULE)
    encoded = to_utf8_bytes(texts)
    trigram_starts = np.flatnonzero(words.remaining >= 3)
    trigram_keys = words.gram_hashes(3).view(np.int64) + words.owners
    duplicate_starts = trigram_starts[
        pd.Index(trigram_keys[trigram_starts]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(trigram_keys), bool)
    is_repeated[duplicate_starts] = is_repeated[duplicate_starts + 1] = is_repeated[
        duplicate_starts + 2
    ] = True
    return [
        words.counts,
        [len(text.translate(None, _NON_WORD_BYTES)) for text in encoded],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        np.diff(counts_to_offsets(is_repeated)[words.bounds]),
    ]


def _minhash_keys(texts: pa.Array) -> np.ndarray:
    """Return each text's MinHash over five-word shingles, shared by its duplicates and most near duplicates."""
    words = TokenisedBlock(texts, CASED_WHITESPACE_RULE)
    is_shingle_start = words.remaining >= 5
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        words.owners[is_shingle_start],
        words.gram_hashes(5).view(np.int64)[is_shingle_start],
    )
    return min_hashes


def _estimate_char_widths(texts: list[bytes]) -> np.ndarray:
    widths = [
        len(text) / max(len(text.translate(None, _CONTINUATION_BYTES)), 1)
        for text in texts
    ]
    return np.rint(widths).astype(np.int64).clip(_UTF8_WIDTHS[0], _UTF8_WIDTHS[-1])


def _interpolate_ratio_bounds(
    sizes: np.ndarray | int, bands: Sequence[CompressionBand]
) -> tuple[np.ndarray, np.ndarray]:
    log_sizes = np.log(np.maximum(sizes, 1))
    n_bytes, lower, upper = zip(*sorted(bands), strict=True)
    return np.interp(log_sizes, np.log(n_bytes), lower), np.interp(
        log_sizes, np.log(n_bytes), upper
    )


def _compute_compression_ratios(
    texts: list[bytes], bands: Mapping[int, Sequence[CompressionBand]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's compression ratio and the lower and upper bounds for its length and script."""
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    )
    ratios = np.array(
        [len(compressor.compress(text)) / len(text) if text else 1.0 for text in texts]
    )
    sizes = np.array([len(text) for text in texts])
    widths = _estimate_char_widths(texts)
    bounds = np.empty((2, len(texts)))
    for width in np.unique(widths):
        bounds[:, widths == width] = _interpolate_ratio_bounds(
            sizes[widths == width], bands[width]
        )
    return ratios, *bounds


def _compute_compression_metrics(
    texts: pa.Array, bands: Mapping[int, Sequence[CompressionBand]], chunk_bytes: int
) -> list:
    encoded = to_utf8_bytes(texts)
    sizes = np.array([len(text) for text in encoded])
    chunks = [
        text[start : start + chunk_bytes]
        for text in encoded
        for start in range(0, len(text), chunk_bytes)
    ]
    text_indices = np.repeat(np.arange(len(sizes)), -(-sizes // chunk_bytes))
    chunk_sizes = np.array([len(chunk) for chunk in chunks])
    ratios, lower, upper = _compute_compression_ratios(chunks, bands)
    outlier_bytes = (
        np.bincount(text_indices, chunk_sizes * mask, len(sizes))
        for mask in (ratios < lower, ratios > upper)
    )
    return [
        *_compute_compression_ratios(encoded, bands),
        *(n_bytes / np.maximum(sizes, 1) for n_bytes in outlier_bytes),
    ]


def _band_from_quartiles(
    n_bytes: int, lower_quartile: float, median: float, upper_quartile: float
) -> CompressionBand:
    stddev = (upper_quartile - lower_quartile) / _IQR_PER_STDDEV
    lower = median - max(_DEVIATIONS_BELOW * stddev, _MIN_MARGIN_BELOW * median)
    upper = median + max(_DEVIATIONS_ABOVE * stddev, _MIN_MARGIN_ABOVE * median)
    return CompressionBand(
        n_bytes,
        *np.clip([lower, upper], *_interpolate_ratio_bounds(n_bytes, DEFAULT_BANDS)),
    )


def _fit_bands(
    docs: DataFrame, base_failed: Column
) -> dict[int, list[CompressionBand]]:
    """Fit a band around the median ratio for each character width and length bucket (two buckets per doubling).

    Uses all texts that pass the word rules and ``DEFAULT_BANDS``, deduplicated by MinHash so that duplicates
    can't bias a band. Quartiles are exact over rounded values, which bounds the number of values held per task.
    """

    def compute_metrics(texts: pa.Array) -> list:
        encoded = to_utf8_bytes(texts)
        ratios, lower, upper = _compute_compression_ratios(
            encoded, dict.fromkeys(_UTF8_WIDTHS, DEFAULT_BANDS)
        )
        log_sizes = np.log2([max(len(text), 1) for text in encoded])
        in_bounds = (lower <= ratios) & (ratios <= upper)
        return [
            *_compute_word_metrics(texts),
            _minhash_keys(texts),
            _estimate_char_widths(encoded),
            log_sizes,
            ratios,
            in_bounds,
        ]

    schema = f"{_WORD_FIELDS}, family long, width long, scale double, ratio double, plausible boolean"
    bucket_stats = (
        with_struct_fields(docs.select("text"), map_texts(compute_metrics, schema))
        .where(F.col("plausible") & ~base_failed)
        .groupBy("width", F.floor(2 * F.col("scale")).alias("step"), "family")
        .agg(F.min(F.struct("scale", "ratio")).alias("shortest"))
        .groupBy("width", "step")
        .agg(
            F.median(F.round("shortest.scale", 3)),
            F.percentile(F.round("shortest.ratio", 3), [0.25, 0.5, 0.75]),
            F.count("*"),
        )
    )
    bands_by_width = {width: [] for width in _UTF8_WIDTHS}
    for width, _, log_size, quartiles, n_distinct_texts in bucket_stats.collect():
        if n_distinct_texts >= _MIN_TEXTS_PER_BAND:
            bands_by_width[width].append(
                _band_from_quartiles(round(2**log_size), *quartiles)
            )
    for bands in bands_by_width.values():
        bands += [
            default
            for default in DEFAULT_BANDS
            if not any(1 / 4 < default.n_bytes / band.n_bytes < 4 for band in bands)
        ]
    return bands_by_width


def evaluate_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] | None = None,
    chunk_bytes: int = 2048,
    max_junk_fraction: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbol_percent: int = 25,
) -> DataFrame:
    """Add quality metrics, a nullable rejection ``reason`` and a ``kept`` flag to each row, without shuffling text.

    Words are split on ASCII whitespace and are case-sensitive. The word metrics are ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in trigrams that occur more than once).

    ``reason`` is the first of these checks to fail; a value exactly at a threshold passes:

    - ``too_short`` or ``repeated_words``: the word rules, which also set ``base_failed``;
    - ``repetitive`` or ``incompressible``: ``ratio`` is below ``lowest`` or above ``highest``, respectively;
    - ``junk_chunks``: ``repetitive_share`` plus ``incompressible_share``, the fractions of bytes in such chunks,
      exceeds ``max_junk_fraction``;
    - ``symbols``: more than ``max_symbol_percent`` symbols per hundred words. This needs its own check because
      short symbol spam compresses like prose.

    If ``bands`` is omitted, they are fitted in a first pass over all of ``docs``. Results then depend on the
    corpus, and most texts of each length and script must be prose. Away from lengths with enough texts, the
    bounds fall back to ``DEFAULT_BANDS``.

    A null or empty text has zero counts and a ratio of 1, and is too short. Duplicate rows get identical results,
    empty input returns an empty result, and the new columns overwrite existing columns of the same name.
    """
    too_short = F.col("n_words") < min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    bands_by_width = (
        _fit_bands(docs, too_short | too_many_repeats)
        if bands is None
        else dict.fromkeys(_UTF8_WIDTHS, bands)
    )

    def compute_metrics(texts: pa.Array) -> list:
        return _compute_word_metrics(texts) + _compute_compression_metrics(
            texts, bands_by_width, chunk_bytes
        )

    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("lowest"), "repetitive")
        .when(F.col("ratio") > F.col("highest"), "incompressible")
        .when(
            F.col("repetitive_share") + F.col("incompressible_share")
            > max_junk_fraction,
            "junk_chunks",
        )
        .when(
            100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words"), "symbols"
        )
    )
    with_metrics = with_struct_fields(
        docs, map_texts(compute_metrics, f"{_WORD_FIELDS}, {_RATIO_FIELDS}")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": F.isnull(reason),
        }
    )
