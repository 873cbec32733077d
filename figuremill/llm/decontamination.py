"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum n-gram hash in each window of words is selected as its fingerprint. The selection depends only
on the window, so texts that share a window always share its fingerprint. A seed is a fingerprint plus the
surrounding words of the windows that selected it. Seeds are joined on fingerprint, then extended to those
windows and compared word for word, so full documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.llm.frames import filter_by_keys, row_key, split_rare_rows
from figuremill.llm.texts import (
    ALPHANUMERIC_RULE,
    OUTPUT_BATCH_ROWS,
    TokenisedBlock,
    counts_to_offsets,
    to_list_array,
    flat_map_texts,
    map_texts,
    positions_within_groups,
)
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.sources.scratch import materialise

# Cap the bitmap filter at 16 MB. More false positives send more seeds to the join but do not affect results.
MAX_SIEVE_BITS = 2**27
_SEED_SCHEMA = "fingerprint long, width long, first_word long, words array<string>"

# Fingerprints, start offsets of the first and last window that selected each one, and the window width.
_Fingerprints = tuple[np.ndarray, np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark overlap detection.

    A document is contaminated if at least ``percent`` percent of its words fall in windows of ``window_words``
    words that also occur in a benchmark item. A shorter item is treated as a single window. ``gram_words``
    only affects the number of fingerprints.
    """

    window_words: int = 13
    gram_words: int = 8
    percent: int = 5


class _BenchmarkIndex(NamedTuple):
    """A benchmark's materialised seeds, window widths and broadcast bitmap filter of fingerprints."""

    overlap: OverlapConfig
    seeds: DataFrame
    widths: list[int]
    sieve: Broadcast


def winnow(
    words: TokenisedBlock, window_starts: np.ndarray, width: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute fingerprints for the windows of ``width`` words beginning at ``window_starts``.

    Also returns the start offsets of the first and last window that selected each fingerprint. Ties go to the
    rightmost n-gram.
    """
    gram_words = min(gram_words, width)
    hashes = words.gram_hashes(gram_words)
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int16)
    for offset in range(1, width - gram_words + 1):
        np.maximum(
            min_offsets[:-offset],
            (hashes[offset:] <= min_hashes[:-offset]) * np.int16(offset),
            out=min_offsets[:-offset],
        )
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
    run_bounds = np.flatnonzero(
        np.diff(window_starts + min_offsets[window_starts], prepend=-1, append=-1)
    )
    first = window_starts[run_bounds[:-1]]
    last = window_starts[run_bounds[1:] - 1]
    return min_hashes[first].view(np.int64), first, last


def _to_seed_batches(
    words: TokenisedBlock, fingerprint_groups: Iterator[_Fingerprints]
) -> Iterator[list]:
    """Yield batches of seeds, each holding the source text indices followed by the seed columns."""
    strings = words.strings()
    for *columns, width in fingerprint_groups:
        for batch_start in range(0, len(columns[0]), OUTPUT_BATCH_ROWS):
            fingerprints, first, last = (
                column[batch_start : batch_start + OUTPUT_BATCH_ROWS]
                for column in columns
            )
            lengths = last - first + width
            text_indices = words.owners[first]
            context_words = to_list_array(
                strings.take(
                    np.repeat(first, lengths) + positions_within_groups(lengths)
                ),
                counts_to_offsets(lengths),
            )
            yield [
                text_indices,
                fingerprints,
                np.full_like(first, width),
                first - words.bounds[text_indices],
                context_words,
            ]


def _fingerprint_benchmark_items(
    words: TokenisedBlock, overlap: OverlapConfig
) -> Iterator[_Fingerprints]:
    widths = np.minimum(words.counts, overlap.window_words)[words.owners]
    for width in np.unique(widths):
        window_starts = np.flatnonzero((widths == width) & (words.remaining >= width))
        yield *winnow(words, window_starts, width, overlap.gram_words), width


def _prefilter_fingerprints(
    words: TokenisedBlock, widths: list[int], gram_words: int, bitmap: np.ndarray
) -> Iterator[_Fingerprints]:
    """Yield the document fingerprints that pass the bitmap filter."""
    for width in widths:
        fingerprints, first, last = winnow(
            words, np.flatnonzero(words.remaining >= width), width, gram_words
        )
        passed = np.flatnonzero(
            (bitmap[(fingerprints >> 6) & (len(bitmap) - 1)] >> (fingerprints & 63)) & 1
        )
        yield fingerprints[passed], first[passed], last[passed], width


def _scan(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Return one row per document with ``n_words`` and one row per seed with it null, keyed by ``row_key``."""
    overlap, _, widths, bitmap = index

    def extract_counts_and_seeds(texts: pa.Array) -> Iterator[list]:
        words = TokenisedBlock(texts, ALPHANUMERIC_RULE)
        yield [np.arange(len(texts)), *[[None] * len(texts)] * 4, words.counts]
        for seed_batch in _to_seed_batches(
            words,
            _prefilter_fingerprints(words, widths, overlap.gram_words, bitmap.value),
        ):
            yield [*seed_batch, [None] * len(seed_batch[0])]

    return flat_map_texts(
        docs.select(row_key().alias("row_key"), "text"),
        extract_counts_and_seeds,
        f"{_SEED_SCHEMA}, n_words long",
    )


def _may_be_contaminated(index: _BenchmarkIndex) -> Column:
    """Check whether a document would reach the contamination threshold if every word of every seed matched."""
    overlap, _, widths, bitmap = index

    def flag_candidates(texts: pa.Array) -> list:
        words = TokenisedBlock(texts, ALPHANUMERIC_RULE)
        max_hits = np.zeros(len(texts), np.int64)
        for _, first, last, width in _prefilter_fingerprints(
            words, widths, overlap.gram_words, bitmap.value
        ):
            np.add.at(max_hits, words.owners[first], last - first + width)
        return [(max_hits > 0) & (100 * max_hits >= overlap.percent * words.counts)]

    return map_texts(flag_candidates, "possible boolean")["possible"]


def _build_bitmap_filter(seeds_df: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a bitmap with a bit set for every fingerprint in ``seeds_df``."""
    bitmap = np.zeros(min(MAX_SIEVE_BITS // 64, 16 << n_seeds.bit_length()), np.int64)
    cell_index = (
        F.shiftright("fingerprint", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
    )
    cell_masks = (
        seeds_df.groupBy(cell_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _build_benchmark_index(
    benchmark_df: DataFrame, overlap: OverlapConfig
) -> _BenchmarkIndex:
    def extract_seeds(texts: pa.Array) -> Iterator[list]:
        words = TokenisedBlock(texts, ALPHANUMERIC_RULE)
        return _to_seed_batches(words, _fingerprint_benchmark_items(words, overlap))

    seeds_df = materialise(
        flat_map_texts(
            benchmark_df.select(F.col("item_id").cast("string"), "text"),
            extract_seeds,
            _SEED_SCHEMA,
        )
    )
    counts_by_width = dict(seeds_df.groupBy("width").count().collect())
    bitmap = benchmark_df.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(seeds_df, sum(counts_by_width.values()))
    )
    return _BenchmarkIndex(overlap, seeds_df, sorted(counts_by_width), bitmap)


def _extend_seeds(seeds_df: DataFrame) -> DataFrame:
    """Explode each seed into one row per window, with its ``passage`` and ``start`` and ``end`` word offsets."""
    exploded_df = seeds_df.withColumn(
        "step", F.expr("explode(sequence(0, int(size(words) - width)))")
    )
    start = F.col("first_word") + F.col("step")
    passage = F.expr("array_join(slice(words, step + 1, int(width)), ' ')")
    return exploded_df.withColumns(
        {"passage": passage, "start": start, "end": start + F.col("width")}
    )


def _merge_spans(hits_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into ``spans`` for each ``row_key``."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits_df.select("row_key", "start", "end")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span_no", F.count_if("opens").over(window_spec))
        .groupBy("row_key", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )


def _match_benchmark(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    scanned_df = materialise(_scan(docs, index))
    word_counts_df = scanned_df.filter(F.isnotnull("n_words")).select(
        "row_key.doc_id", "row_key", "n_words"
    )
    seeds_df = join_skewed_aggregate(
        scanned_df, index.seeds.select("fingerprint").distinct(), "fingerprint"
    )

    # Join item ids once per document and passage, rather than once per occurrence of the passage.
    item_windows_df = _extend_seeds(index.seeds).select("passage", "item_id").distinct()
    hits_df = join_skewed_aggregate(
        _extend_seeds(seeds_df), item_windows_df.select("passage").distinct(), "passage"
    )
    hits_df = materialise(hits_df.select("row_key", "passage", "start", "end"))
    matched_items_df = (
        hits_df.select("row_key", "passage").distinct().join(item_windows_df, "passage")
    )
    item_ids_df = matched_items_df.groupBy("row_key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )

    n_hit = F.col("n_hit")
    return (
        word_counts_df.join(_merge_spans(hits_df), "row_key", "left")
        .join(item_ids_df, "row_key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= index.overlap.percent * F.col("n_words")),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find where each document overlaps the items in ``benchmark_df``, which has ``item_id`` and ``text``.

    Text is tokenised on non-alphanumeric ASCII characters, and A to Z are lowercased. Returns ``doc_id``,
    ``row_key``, ``n_words``, the matched word ``spans`` (zero-based, end exclusive), the matched word count
    ``n_hit``, the sorted distinct ``item_ids`` as strings, and a ``contaminated`` flag.

    The benchmark can be any size, since only a bitmap of its fingerprints is broadcast. Null and empty texts
    have no words and never match. Rows are evaluated independently, including duplicates and rows with a null
    id. Items with a null id produce matches but are omitted from ``item_ids``. Other columns are ignored.
    Empty input produces empty output, and an empty benchmark produces no matches.
    """
    return _match_benchmark(docs, _build_benchmark_index(benchmark_df, overlap))


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns.

    Only rows whose seeds could reach the threshold are joined.
    """
    index = _build_benchmark_index(benchmark_df, overlap)
    candidates_df, clean_df = split_rare_rows(docs, _may_be_contaminated(index))
    contaminated_keys_df = (
        _match_benchmark(candidates_df, index)
        .filter("contaminated")
        .select("row_key")
        .distinct()
    )
    return filter_by_keys(
        candidates_df, row_key(), contaminated_keys_df, "left_anti"
    ).union(clean_df)
