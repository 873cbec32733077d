"""Joins and running totals that preserve parallelism on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from figuremill.sources.scratch import materialise

# Maximum group size, in rows, to sort in a single task.
MAX_GROUP_ROWS = 250_000


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per join key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An
    aggregate on the join key is already partitioned by it, so it would be joined without another shuffle
    and one task would process the entire hot key. Rebalancing the aggregate (the smaller side) avoids this.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def _exclusive_running_total(
    weight: Column | str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(weight).over(window))


def with_exclusive_running_total(
    df: DataFrame,
    groups_df: DataFrame,
    key: list[str],
    order: Sequence[str],
    weight: Column,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the preceding rows in each group.

    ``groups_df`` has one row per ``key`` with the row count in ``group_rows``; all its columns are
    included in the result. Groups of up to ``max_group_rows`` rows use a regular window. Larger groups
    are range-partitioned and summed in parallel, then each range is offset by the total of the preceding
    ranges. Ties in ``order`` are broken arbitrarily.
    """
    groups_df = materialise(groups_df)
    skewed_groups_df = groups_df.filter(F.col("group_rows") > max_group_rows)
    prefix_sum = _exclusive_running_total(weight, key, order)
    if skewed_groups_df.isEmpty():
        return df.join(groups_df, key).withColumn("total_before", prefix_sum)

    skewed_groups_df = materialise(skewed_groups_df)
    regular_df = (
        df.join(skewed_groups_df, key, "left_anti")
        .join(groups_df, key)
        .withColumn("total_before", prefix_sum)
    )

    # Unique row IDs allow identical rows to be split across ranges. The IDs and range assignments are
    # non-deterministic, so materialise both immediately to keep them stable across task retries.
    indexed_df = materialise(
        df.join(skewed_groups_df, key).withColumn(
            "serial_no", F.monotonically_increasing_id()
        )
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = indexed_df.repartitionByRange(
        n_partitions, *key, *order, "serial_no"
    )
    with_range_id_df = materialise(
        repartitioned_df.withColumn("range_no", F.spark_partition_id())
    )
    range_key = [*key, "range_no"]
    offsets_df = (
        with_range_id_df.groupBy(*range_key)
        .agg(F.sum(weight).alias("range_total"))
        .select(
            *range_key,
            _exclusive_running_total("range_total", key, ["range_no"]).alias("shift"),
        )
    )
    skewed_df = with_range_id_df.join(offsets_df, range_key).withColumn(
        "total_before",
        F.col("shift") + _exclusive_running_total(weight, range_key, order),
    )
    return regular_df.unionByName(skewed_df.select(*regular_df.columns))
