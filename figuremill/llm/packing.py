"""Pack tokenised documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. The cutting-stock patterns computed from it
define numbered slots for each length, and each piece is assigned to the slot that matches its rank.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.llm.cutting_stock import PackingPlan, plan_sequences
from figuremill.llm.frames import total_before, with_hash_ordered_cumsum
from figuremill.llm.texts import (
    counts_to_offsets,
    to_list_array,
    map_texts,
    positions_within_groups,
    to_binary_array,
)
from figuremill.llm.tokens import ENCODING_BLOCK_BYTES, Encoder
from figuremill.sources.scratch import materialise

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
N_WIDTHS = 256


def tokenise_and_split(
    docs: DataFrame, vocabulary_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it into pieces only if it exceeds ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count
    ``doc_tokens``, and its ``ids`` as little-endian uint32 values. A null or empty text yields one piece
    containing only the EOS token. Rows are processed independently, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns an empty result.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary_path))

    def tokenise_batch(texts: pa.Array) -> list:
        ids, offsets = encoder.value.ids(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // capacity)
        starts = positions_within_groups(n_pieces) * capacity
        doc_lengths = np.repeat(doc_tokens, n_pieces)
        lengths = np.minimum(capacity, doc_lengths - starts)
        columns = [
            starts,
            lengths,
            doc_lengths,
            to_binary_array(ids, ID_BYTES * counts_to_offsets(lengths)),
        ]
        pieces = pa.StructArray.from_arrays(
            columns, ["start", "length", "doc_tokens", "ids"]
        )
        return [to_list_array(pieces, counts_to_offsets(n_pieces))]

    schema = (
        "pieces array<struct<start long, length long, doc_tokens long, ids binary>>"
    )
    tokenised = docs.select(
        "doc_id", map_texts(tokenise_batch, schema, ENCODING_BLOCK_BYTES).alias("cut")
    )
    return tokenised.select("doc_id", F.inline("cut.pieces"))


def _broadcast_lookup(
    spark: SparkSession, column_names: list[str], rows: list
) -> DataFrame:
    """Build a broadcast integer lookup table, bounded by the capacity and number of widths, not the corpus size."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(spark.createDataFrame(pa.table(list(columns), column_names)))


def _build_slot_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return the rank range assigned to each pattern and width, with ``per_sequence`` pieces in each sequence."""
    widths = plan.widths
    rows, next_rank, next_sequence = [], np.zeros_like(widths), 0
    for pattern, n_sequences in plan.patterns:
        end_rank = next_rank + pattern * n_sequences
        rows += [
            (widths[i], next_rank[i], end_rank[i], pattern[i], next_sequence)
            for i in np.flatnonzero(pattern)
        ]
        next_rank, next_sequence = end_rank, next_sequence + n_sequences
    return _broadcast_lookup(
        spark,
        ["width", "first_rank", "end_rank", "per_sequence", "first_sequence"],
        rows,
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if 0 in histogram:
        raise ValueError(f"every piece must be from 1 to {capacity} tokens long")
    return histogram


def _split_by_plan(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Split each piece from :func:`tokenise_and_split` into the parts that ``plan`` specifies for its length."""
    rows = [
        (length, sum(parts[:i]), part)
        for length, parts in plan.parts.items()
        for i, part in enumerate(parts)
    ]
    offset = F.col("skipped")
    part_length = F.col("part")
    ids = F.substring(
        "ids", (ID_BYTES * offset + 1).cast("int"), (ID_BYTES * part_length).cast("int")
    )
    joined = pieces.join(
        _broadcast_lookup(pieces.sparkSession, ["length", "skipped", "part"], rows),
        "length",
    )
    return joined.withColumns(
        {"start": F.col("start") + offset, "length": part_length, "ids": ids}
    ).select(pieces.columns)


def _assign_to_sequences(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    spark = pieces.sparkSession
    binned = pieces.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    binned = binned.join(
        _broadcast_lookup(spark, ["length", "width"], list(plan.width_of.items())),
        "length",
    )
    assigned = (
        with_hash_ordered_cumsum(
            binned, ["width"], ["doc_id", "start", "length"], F.lit(1), "rank"
        )
        .join(_build_slot_ranges(spark, plan), "width")
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
    )
    offset = total_before("length", ["sequence_id"], [F.desc("width"), "rank"])
    return assigned.withColumn("offset", offset).select(
        "piece.*", "sequence_id", "offset"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, n_widths: int = N_WIDTHS
) -> DataFrame:
    """Pack pieces without splitting them, adding a ``sequence_id`` and an ``offset``, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. The linear program has one constraint for each of at most ``n_widths`` widths, and each length
    is rounded up to the nearest width. Pieces of the same width are ranked by a hash of id and start, in parallel
    ranges, to handle skewed lengths. Duplicate pieces each get their own slot, and empty input returns an empty
    result. Other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    return _assign_to_sequences(
        pieces, plan_sequences(_length_histogram(pieces, capacity), capacity, n_widths)
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = 0.02,
    content: Column | str = "ids",
) -> DataFrame:
    """Tokenise documents and pack them as in :func:`pack_pieces`, keeping padding low for any length distribution.

    If packing whole pieces would leave a padding fraction above ``max_padding``, for example when most are just
    over half a sequence long, poorly fitting pieces are split further. In that case the texts are tokenised twice.
    ``content`` selects each piece's payload: its ``ids``, or a smaller derived value such as a checksum. Nulls,
    empty texts, duplicate rows and other columns are handled as in :func:`tokenise_and_split`.
    """

    def materialise_pieces(pieces: DataFrame) -> DataFrame:
        return materialise(
            pieces.select("doc_id", "start", "length", content, "doc_tokens")
        )

    tokenised = tokenise_and_split(docs, vocabulary_path, eos_id, capacity)
    pieces = materialise_pieces(tokenised)
    plan = plan_sequences(
        _length_histogram(pieces, capacity), capacity, N_WIDTHS, max_padding
    )
    return _assign_to_sequences(
        (
            materialise_pieces(_split_by_plan(tokenised, plan))
            if plan.has_cuts
            else pieces
        ),
        plan,
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one training row per ``sequence_id``.

    ``input_ids`` is padded to ``capacity``. ``doc_ids`` and ``lengths`` list the pieces in order,
    as needed to build an attention mask.
    """

    @F.arrow_udf("array<long>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        rows = np.full((len(sequences), capacity), pad_id, np.int64)
        for row, parts in zip(rows, sequences.to_pylist(), strict=True):
            ids = np.frombuffer(b"".join(parts), "<u4")
            row[: len(ids)] = ids
        return to_list_array(rows.ravel(), np.arange(len(rows) + 1) * capacity)

    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("pieces.ids").alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
