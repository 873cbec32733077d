"""Count the n-grams or words in a corpus and sum their weights per document."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.llm.frames import materialize_with_row_ids, with_struct_fields
from figuremill.llm.texts import (
    iter_byte_blocks,
    to_list_array,
    map_texts,
    configure_workers,
    sanitise_text,
)

# Returns the 64-bit keys of a block of texts, in text order, and the offsets that delimit each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Returns the keys in any order and in any number of batches, which is sufficient for counting.
BatchedKeyExtractor = Callable[[pa.Array], Iterable[np.ndarray]]

MAX_BROADCAST_KEYS = 2**20
_MAX_PENDING_COUNTS = 2**20
_KEY_BLOCK_BYTES = 2**19


class KeyWeights(NamedTuple):
    """A materialised ``table`` of every ``key`` in a corpus, its frequency (``uses``) and one or more weights."""

    keys_of: KeyExtractor
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("key", "uses")]


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    return (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )


def _iter_partial_counts(
    texts: pa.Array, extract_keys: BatchedKeyExtractor
) -> Iterator[pa.Table]:
    pending = []
    for block in iter_byte_blocks(texts, _KEY_BLOCK_BYTES):
        for keys in extract_keys(block):
            pending.append(
                pa.table(list(np.unique(keys, return_counts=True)), ["key", "n"])
            )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield _merge_counts(pending)
                pending = []
    if pending:
        yield _merge_counts(pending)


def count_partial_keys(
    docs: DataFrame, extract_keys: BatchedKeyExtractor, label: Column
) -> DataFrame:
    """Return map-side partial counts ``n`` that sum to the frequency of each ``key`` per ``label``.

    Labels are cast to strings, and rows with a null label are dropped.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch["label"].unique():
                for counts in _iter_partial_counts(
                    batch["text"].filter(pc.equal(batch["label"], value)), extract_keys
                ):
                    columns = [
                        pa.repeat(value, len(counts)),
                        counts["key"],
                        counts["n_sum"],
                    ]
                    yield from pa.table(columns, ["label", "key", "n"]).to_batches()

    configure_workers(docs.sparkSession)
    labelled = docs.select(
        label.cast("string").alias("label"), sanitise_text().alias("text")
    ).dropna()
    return labelled.mapInArrow(count_partition, "label string, key long, n long")


def count_training_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` in ``docs`` across all texts (``uses``) and across the training texts only (``n``)."""
    counts = count_partial_keys(
        docs,
        lambda texts: [extract_keys(texts)[0]],
        F.coalesce(is_training, F.lit(False)),
    )
    training_count = F.when(F.col("label").cast("boolean"), F.col("n")).otherwise(0)
    return counts.groupBy("key").agg(
        F.sum("n").alias("uses"), F.sum(training_count).alias("n")
    )


def _collect_top_keys(
    weights: KeyWeights, max_keys: int
) -> tuple[pd.Index, list[np.ndarray]]:
    """Collect up to ``max_keys`` of the most frequent keys and their weights.

    Each weight array ends with a zero, the default for all other keys.
    """
    frequency_bin = F.floor(8 * F.log2("uses"))
    n_keys, cutoff_bin = 0, -1
    for bin_id, count in sorted(
        weights.table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_keys += count
        if n_keys > max_keys:
            cutoff_bin = bin_id
            break
    top_keys = weights.table.where(frequency_bin > cutoff_bin).drop("uses").toArrow()
    return pd.Index(top_keys["key"].to_numpy()), [
        np.append(top_keys[name].to_numpy(), 0) for name in weights.names
    ]


def sum_weights(
    docs: DataFrame,
    models: list[KeyWeights],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id`` and every weight column of ``models`` summed over the keys in its text.

    The most frequent keys, up to ``max_broadcast_keys`` per model, are broadcast and summed map-side. The
    remaining keys are joined with the model's table, so the sums are complete for any model size and hot keys
    are never shuffled. Every text must have at least one key.
    """
    top_keys_bc = docs.sparkSession.sparkContext.broadcast(
        [_collect_top_keys(model, max_broadcast_keys) for model in models]
    )
    extractors = [model.keys_of for model in models]

    def sum_broadcast_weights(texts: pa.Array) -> list:
        columns = []
        for extract_keys, (key_index, weights) in zip(
            extractors, top_keys_bc.value, strict=True
        ):
            keys, offsets = extract_keys(texts)
            weight_indices = key_index.get_indexer(keys)
            rare_positions = np.flatnonzero(weight_indices < 0)
            columns += [
                np.add.reduceat(weight[weight_indices], offsets[:-1])
                for weight in weights
            ]
            columns.append(
                to_list_array(
                    keys[rare_positions], np.searchsorted(rare_positions, offsets)
                )
            )
        return columns

    fields = []
    for i, model in enumerate(models):
        fields += [
            *map(" ".join, model.table.select(model.names).dtypes),
            f"rare_{i} array<long>",
        ]
    sums_col = map_texts(sum_broadcast_weights, ", ".join(fields), _KEY_BLOCK_BYTES)
    result = partial_sums = materialize_with_row_ids(
        with_struct_fields(docs.select("doc_id", "text"), sums_col).drop("text")
    )
    total_cols = []
    for i, model in enumerate(models):
        rare_weights = partial_sums.select(
            "row_no", F.explode(f"rare_{i}").alias("key")
        ).join(model.table, "key")
        rare_sums = rare_weights.groupBy("row_no").agg(
            *(F.sum(name).alias(f"rest_{name}") for name in model.names)
        )
        result = result.join(rare_sums, "row_no", "left")
        total_cols += [
            (F.col(name) + F.zeroifnull(f"rest_{name}")).alias(name)
            for name in model.names
        ]
    return result.select("doc_id", *total_cols)
