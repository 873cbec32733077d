"""Filter a large table by a set of keys without shuffling the whole table.

The keys are hashed into a Bloom filter whose size is capped, so it can always be broadcast. Only rows that pass
the filter are joined to the actual keys. A saturated filter yields more false positives but the same results.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. At five keys per word, the false positive rate is about 2%.
MAX_WORDS = 2**19


class KeyFilterSplit(NamedTuple):
    """Disjoint split of all rows into matches, false positives and filter misses. ``ruled_out`` is not shuffled."""

    matching: DataFrame
    false_alarms: DataFrame
    ruled_out: DataFrame


def _bloom_word_and_mask(key_columns: list[Column]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(*key_columns)
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(MAX_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def split_by_keys(df: DataFrame, keys: DataFrame) -> KeyFilterSplit:
    """Split ``df`` by membership in ``keys``, joining on all columns of ``keys``. Null keys never match."""
    word_index, mask = _bloom_word_and_mask(
        [F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    )
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    # Use a left join: Spark would push a semi or anti join below the filter and shuffle every row.
    joined_df = probed_df.filter(may_match).join(
        keys.distinct().withColumn("_found", F.lit(True)), keys.columns, "left"
    )
    splits = (
        joined_df.filter("_found"),
        joined_df.filter(F.isnull("_found")),
        probed_df.filter(~may_match),
    )
    return KeyFilterSplit(*[split_df.select(*df.columns) for split_df in splits])
