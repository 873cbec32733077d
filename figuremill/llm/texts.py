"""Vectorised word splitting and hashing on Arrow buffers inside a task.

Texts are processed in blocks of about ``BLOCK_BYTES``, so task memory scales with the block size or the
longest text rather than with the partition size.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**20
BATCH_BYTES = 8_000_000
OUTPUT_BATCH_ROWS = 2**14
SPACE = ord(" ")
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    return bytes(SPACE if is_separator(bytes([code])) else code for code in range(256))


# Byte translation tables that map every separator to a space. The last two also lower-case A to Z.
CASED_WHITESPACE_RULE = _build_translation_table(bytes.isspace)
WHITESPACE_RULE = CASED_WHITESPACE_RULE.lower()
ALPHANUMERIC_RULE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
).lower()


def sanitise_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_byte_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``block_bytes``; a longer text gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield texts[start:end]
        start = end


def configure_workers(spark: SparkSession) -> None:
    """Apply defaults that limit Python worker memory, without overriding existing session settings.

    Caps Arrow batches by byte size, and makes Arrow share the system allocator with numpy and the tokenizers
    instead of keeping a separate pool. Also adds this package to ``PYTHONPATH`` for workers on the driver host.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    )
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).parents[2])
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = environment.get("PYTHONPATH", import_root).split(os.pathsep)
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, import_root]))


def _to_arrow_arrays(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]


def map_texts(
    kernel: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map each row's text to a ``schema_ddl`` struct; ``kernel`` returns one column per field for each block."""
    configure_workers(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_struct_array(columns: Sequence) -> pa.Array:
        return pa.StructArray.from_arrays(
            _to_arrow_arrays(columns, arrow_schema), fields=list(arrow_schema)
        )

    @F.arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                to_struct_array(kernel(block))
                for block in iter_byte_blocks(texts, block_bytes)
            ]
        )
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so the optimiser doesn't copy it into filters and process each text twice.
    return apply_kernel.asNondeterministic()(sanitise_text())


def flat_map_texts(
    df: DataFrame, kernel: Callable[[pa.Array], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Return one row per kernel result: the columns of ``df`` except ``text``, then the ``schema_ddl`` fields.

    For each block of texts, ``kernel`` yields chunks holding the text indices followed by one column per field,
    so a text with millions of results never produces a large row.
    """
    configure_workers(df.sparkSession)
    passthrough_schema = df.drop("text").schema
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(passthrough_schema.names)
            for block in iter_byte_blocks(batch["text"]):
                for text_indices, *columns in kernel(block):
                    arrays = remaining.take(
                        pa.array(text_indices, pa.int64())
                    ).columns + _to_arrow_arrays(columns, arrow_schema)
                    yield pa.record_batch(
                        arrays, passthrough_schema.names + result_schema.names
                    )
                remaining = remaining[len(block) :]
            pa.default_memory_pool().release_unused()

    return df.withColumn("text", sanitise_text()).mapInArrow(
        apply_kernel, StructType([*passthrough_schema, *result_schema]).toNullable()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within consecutive groups of the given sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenisedBlock:
    """A block of texts split into words by a translation table, with words indexed across the whole block.

    Word ``i`` is the ``lengths[i]`` bytes of ``data`` starting at ``starts[i]``. Text ``t`` has ``counts[t]``
    words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, rule: bytes):
        # Pad with trailing spaces so the last word can be read eight bytes at a time.
        self.data = b" ".join([b"", *to_utf8_bytes(texts), b" " * 7]).translate(rule)
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        n_chunks = (self.lengths + 7) >> 3
        chunk_offsets = positions_within_groups(n_chunks) << 3
        bytes_left = (np.repeat(self.lengths, n_chunks) - chunk_offsets).view(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = uint64_view[np.repeat(self.starts, n_chunks) + chunk_offsets] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        prefix_sums = np.cumsum(mix64(mix64(chunks) + bytes_left))[
            np.cumsum(n_chunks) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, n):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes[:-step] += self.hashes[step:] * (self.remaining[:-step] > step)
        return mix64(ngram_hashes)

    def strings(self) -> pa.Array:
        return to_binary_array(
            self.data.translate(None, b" "), counts_to_offsets(self.lengths)
        ).view(pa.string())
