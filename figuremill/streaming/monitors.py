"""Streaming monitors for loaded figures: weekly extraction quality and value conflicts between sources."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, TimestampNTZType

from figuremill.operators.grading import tier_count_aggregates
from figuremill.operators.observations import build_observations
from figuremill.plans.parallel import run_in_parallel
from figuremill.plans.upkeep import FACT_LAYOUT
from figuremill.schemas import FACT_KEY, RAW_EXTRACTIONS, schema
from figuremill.session import changed_settings
from figuremill.sources.scratch import materialise
from figuremill.sources.warehouse import Warehouse
from figuremill.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_inbox,
    start_stream,
)

WEEKLY_TIERS = "weekly_tier_counts"
WATCHED_KEYS = "watched_keys"
ALERTS = "conflict_alerts"

WEEKLY_STATE_PARTITIONS = 4

_CONFLICT_STATE_SCHEMA = schema(
    *FACT_KEY,
    first_seen_at=TimestampNTZType(),
    conflict_at=TimestampNTZType(),
    low_value=DoubleType(),
    high_value=DoubleType(),
    first_value=DoubleType(),
)
_ALERT_SCHEMA = _CONFLICT_STATE_SCHEMA[:-1]


def weekly_tier_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows by load week (starting Monday) and verification tier. Supports batch and streaming input."""
    week_start = F.trunc(F.col("loaded_at").cast("date"), "week").cast("timestamp_ntz")
    agg_df = raw_df.groupBy(week_start.alias("week_start")).agg(
        F.count("*").alias("n_rows"), *tier_count_aggregates()
    )
    n_unconfirmed = F.col("n_rows") - F.col("n_pair")
    return agg_df.withColumns(
        {
            "n_other": n_unconfirmed - F.col("n_value_only") - F.col("n_none"),
            "review_share": n_unconfirmed / F.col("n_rows"),
        }
    )


def start_tier_counts(
    warehouse: Warehouse, input_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains weekly tier counts. State is one row per week, so late data is never dropped."""
    counts_df = weekly_tier_counts(
        read_inbox(warehouse.spark, input_dir, RAW_EXTRACTIONS, trigger)
    )
    warehouse.create(WEEKLY_TIERS, counts_df.schema)
    write_batch = partial(warehouse.replace, WEEKLY_TIERS)
    # A streaming query keeps the settings it starts with and checkpoints every state partition in each micro-batch.
    with changed_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(WEEKLY_STATE_PARTITIONS)}
    ):
        return start_stream(
            warehouse,
            "tier_counts",
            counts_df,
            write_batch,
            trigger,
            output_mode="complete",
        )


def _state_to_value_ranges(state_df: DataFrame) -> DataFrame:
    """Unpivot each key's state into up to two rows: its first value and its value range at the first conflict.

    Loads between the two repeat the first value, and later loads can't change the first conflict, so
    these rows are enough to handle out-of-order loads correctly.
    """
    first = ("first_seen_at", "first_value", "first_value")
    conflict = ("conflict_at", "low_value", "high_value")
    value_ranges = F.stack(F.lit(2), *first, *conflict).alias(
        "loaded_at", "low_value", "high_value"
    )
    return state_df.select(*FACT_KEY, value_ranges).filter(F.isnotnull("loaded_at"))


def _compute_conflict_state(ranges_df: DataFrame) -> DataFrame:
    """Aggregate per-load value ranges by key, finding the first load where the running min and max differ."""
    window = Window.partitionBy(*FACT_KEY).orderBy("loaded_at")
    running_ranges_df = ranges_df.withColumns(
        {
            "low_value": F.min("low_value").over(window),
            "high_value": F.max("high_value").over(window),
        }
    )
    conflict_at = F.when(F.col("low_value") != F.col("high_value"), F.col("loaded_at"))
    return running_ranges_df.groupBy(*FACT_KEY).agg(
        F.min("loaded_at").alias("first_seen_at"),
        F.min(conflict_at).alias("conflict_at"),
        F.min_by("low_value", conflict_at).alias("low_value"),
        F.min_by("high_value", conflict_at).alias("high_value"),
        F.min_by("low_value", "loaded_at").alias("first_value"),
    )


def _select_alerts(state_df: DataFrame) -> DataFrame:
    return state_df.filter(F.isnotnull("conflict_at")).drop("first_value")


def start_conflict_alerts(
    warehouse: Warehouse,
    input_dir: str,
    entity_map: DataFrame,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that upserts one alert per fact key, timestamped at the first load where its sources conflict.

    State is one row per key and never expires; each micro-batch reads only the affected quarter partitions. If the
    conflicting load spans several micro-batches, the existing alert is updated rather than duplicated.
    """
    with warehouse.transaction():
        warehouse.create(WATCHED_KEYS, _CONFLICT_STATE_SCHEMA, FACT_LAYOUT)
        warehouse.create(ALERTS, _ALERT_SCHEMA, FACT_LAYOUT)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialise(
            build_observations(batch_df, entity_map)
            .groupBy(*FACT_KEY, "loaded_at")
            .agg(
                F.min("value_num").alias("low_value"),
                F.max("value_num").alias("high_value"),
            )
        )
        quarters = warehouse.quarters_of(WATCHED_KEYS, incoming_df)
        prior_state_df = warehouse.read_quarters(WATCHED_KEYS, quarters).join(
            incoming_df, FACT_KEY, "left_semi"
        )
        state_df = materialise(
            _compute_conflict_state(
                incoming_df.unionByName(_state_to_value_ranges(prior_state_df))
            )
        )
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.upsert(WATCHED_KEYS, quarters, state_df, state_df),
            lambda: warehouse.upsert(
                ALERTS, quarters, state_df, _select_alerts(state_df)
            ),
        )

    raw_df = read_inbox(warehouse.spark, input_dir, RAW_EXTRACTIONS, trigger)
    return start_stream(warehouse, "conflict_alerts", raw_df, process_batch, trigger)
