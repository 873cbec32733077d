"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.sources.scratch import materialise

# Roughly tens of megabytes for rows with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"spare_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any existing columns with the same names."""
    name = temp_column_name()
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialise the result so the ids are stable across task retries."""
    return materialise(df.withColumn("row_no", F.monotonically_increasing_id()))


def row_key() -> Column:
    """Build a composite key of id and text hash that distinguishes rows with null or duplicate ids.

    Joins on this struct are null-safe for its fields.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def split_rare_rows(df: DataFrame, is_rare: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the few rows that need more processing (materialised) and the rest, which can skip shuffles."""
    return materialise(df.filter(is_rare)), df.filter(~is_rare)


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter a wide ``df`` with a ``left_semi`` or ``left_anti`` join on the single fixed-width column of ``keys_df``.

    The keys are counted and broadcast if there are at most ``MAX_BROADCAST_ROWS``. Otherwise the join shuffles.
    """
    name = temp_column_name()
    keys_df = materialise(keys_df.toDF(name))
    return df.join(
        F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_ROWS else keys_df,
        key == F.col(name),
        how,
    )


def total_before(
    weight: Column | str, group_cols: list[str], order: list[str | Column]
) -> Column:
    """Return the exclusive cumulative sum of ``weight`` per group. Each group must fit in a single task."""
    window_spec = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(weight).over(window_spec))


def with_hash_ordered_cumsum(
    df: DataFrame, group_cols: list[str], key: list[str], weight: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the exclusive cumulative sum of ``weight`` per group, ordered by the hash of ``key``.

    Hashes are split into ranges that are summed in parallel and then offset by the totals of the preceding
    ranges, so groups can be any size. The result does not depend on the partitioning.
    ``df`` is scanned twice, and its group columns must not be null.
    """
    n_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    hashed_df = df.withColumn("draw", F.xxhash64(*key, F.lit(name)))
    hashed_df = hashed_df.withColumn("range_no", F.shiftright("draw", 64 - n_bits))
    range_cols = [*group_cols, "range_no"]
    offsets_df = (
        hashed_df.groupBy(*range_cols)
        .agg(F.sum(weight).alias("range_total"))
        .select(
            *range_cols,
            total_before("range_total", group_cols, ["range_no"]).alias("shift"),
        )
    )
    cumsum = F.col("shift") + total_before(weight, range_cols, ["draw", *key])
    return hashed_df.join(offsets_df, range_cols).select(
        *df.columns, cumsum.alias(name)
    )
