"""HyperMinHash sketches of word-shingle sets (Yu and Weber, 2017).

Shingle hashes are partitioned into buckets. A 16-bit register encodes each bucket's minimum hash as its
leading-zero count and the ten bits after the first set bit, a quarter of the size of a plain MinHash value.
Sketches are densified so that short texts can be banded like long ones: each empty bucket copies another
bucket's register and is flagged as borrowed.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from figuremill.llm.texts import (
    WHITESPACE_RULE,
    TokenisedBlock,
    mix64,
    map_texts,
    to_binary_array,
)

BUCKET_BITS = 7
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
MAX_ZEROS = 31
BORROWED_FLAG = 0x8000
# With 32 bands of 4, the false negative rate at a Jaccard similarity of 0.75 is about five in a million.
REGISTERS_PER_BAND = 4

_VALUE_BITS = MAX_ZEROS + 1 + MANTISSA_BITS
_EMPTY_SENTINEL = 2**_VALUE_BITS


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    tokens = TokenisedBlock(texts, WHITESPACE_RULE)
    hashes = tokens.gram_hashes(shingle_words)
    hash_sets = []
    for start, end in itertools.pairwise(tokens.bounds.tolist()):
        shingles = np.sort(
            hashes[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        hash_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return hash_sets


@functools.cache
def _densification_order() -> np.ndarray:
    """Return, for each bucket, the order in which to probe all buckets for a non-empty register."""
    return np.argsort(
        mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            N_BUCKETS, N_BUCKETS
        )
    )


def compute_registers(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes."""
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    hashes = np.concatenate(hash_sets)
    flat_idx = np.repeat(np.arange(len(hash_sets)) * N_BUCKETS, sizes) + (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_hashes = np.full(len(hash_sets) * N_BUCKETS, _EMPTY_SENTINEL)
    np.minimum.at(min_hashes, flat_idx, (hashes % _EMPTY_SENTINEL).view(np.int64))
    min_hashes = min_hashes.reshape(-1, N_BUCKETS)

    leading_zeros = np.clip(_VALUE_BITS - np.frexp(min_hashes)[1], 0, MAX_ZEROS)
    mantissa = (min_hashes >> (MAX_ZEROS - leading_zeros)) % 2**MANTISSA_BITS
    is_filled = min_hashes != _EMPTY_SENTINEL
    registers = np.where(
        is_filled, leading_zeros << MANTISSA_BITS | mantissa, BORROWED_FLAG
    ).astype("<u2")

    rows, buckets = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probes in _densification_order().T:
        is_hit = is_filled[rows, probes[buckets]]
        registers[rows[is_hit], buckets[is_hit]] |= registers[
            rows[is_hit], probes[buckets[is_hit]]
        ]
        rows, buckets = rows[~is_hit], buckets[~is_hit]
    return registers


def sketch(shingle_words: int) -> Column:
    """Sketch each row's shingle set as a struct of ``n_shingles``, a 128-bit ``set_digest`` and ``registers``."""

    def compute_sketches(texts: pa.Array) -> list:
        hash_sets = shingle_sets(texts, shingle_words)
        registers = to_binary_array(
            compute_registers(hash_sets), np.arange(len(hash_sets) + 1) * 2 * N_BUCKETS
        )
        return [
            [len(hashes) for hashes in hash_sets],
            [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
            registers,
        ]

    return map_texts(
        compute_sketches, "n_shingles long, set_digest binary, registers binary"
    )


def band_keys(registers_col: str) -> Column:
    """Return an array column with one LSH key per band of consecutive registers."""
    band_bytes = 2 * REGISTERS_PER_BAND
    band_exprs = (
        f"xxhash64({start}, substring({registers_col}, {start}, {band_bytes}))"
        for start in range(1, 2 * N_BUCKETS, band_bytes)
    )
    return F.expr(f"array({', '.join(band_exprs)})")


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimate how many registers of two disjoint sets match by chance in both leading zeros and mantissa."""
    log_survival = np.log1p(-(0.5 ** np.arange(MAX_ZEROS + 1)) / N_BUCKETS)
    zeros_pmf_a, zeros_pmf_b = (
        np.diff(np.exp(np.outer(size, log_survival))) for size in (size_a, size_b)
    )
    return N_BUCKETS * (zeros_pmf_a * zeros_pmf_b).sum(axis=1) / 2**MANTISSA_BITS


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets used, per pair of register rows."""
    n_used = np.maximum(((a < BORROWED_FLAG) | (b < BORROWED_FLAG)).sum(axis=1), 1)
    n_equal = ((a == b) & (a < BORROWED_FLAG)).sum(axis=1)
    return (n_equal - expected_collisions(size_a, size_b)) / n_used, n_used


def may_reach_threshold(
    threshold: float, a: Column, b: Column, n_std_devs: float = 5.0
) -> Column:
    """Check that two sketches' Jaccard estimate is at most ``n_std_devs`` standard deviations below ``threshold``."""

    @F.arrow_udf("boolean")
    def is_candidate(
        registers_a: pa.Array, registers_b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        flat_arrays = (
            np.frombuffer(b"".join(column.to_pylist()), "<u2")
            for column in (registers_a, registers_b)
        )
        rows_a, rows_b = (array.reshape(-1, N_BUCKETS) for array in flat_arrays)
        estimate, n_used = estimate_jaccard(
            rows_a, rows_b, size_a.to_numpy(), size_b.to_numpy()
        )
        return pa.array(
            estimate
            >= threshold - n_std_devs * np.sqrt(threshold * (1 - threshold) / n_used)
        )

    return is_candidate(
        a["registers"], b["registers"], a["n_shingles"], b["n_shingles"]
    )
