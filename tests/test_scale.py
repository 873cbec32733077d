"""Tests that physical plans scale to large and skewed datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from figuremill.operators import entities, quality, skew
from figuremill.operators.dimensions import dim_company
from figuremill.operators.fact import build_snapshot_fact
from figuremill.operators.observations import (
    get_observations_by_name_prefix,
    build_observations,
    get_observations_for_names,
)
from figuremill.plans import build, load
from figuremill.queries import analyses, audits, changes, extraction, handover, models
from figuremill.queries.sql import statement
from figuremill.schemas import INPUT_TABLES
from figuremill.session import changed_settings
from figuremill.sources import tables
from figuremill.sources.scratch import materialise
from tests.support import (
    assert_same_rows,
    make_figure_row,
    make_df,
    get_physical_plan,
    write_table,
)

# Simulate large inputs: disable automatic broadcast joins and lower the AQE skew thresholds to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def make_skewed_names(spark):
    name_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    return spark.range(0, 60_000, numPartitions=8).select(
        name_col.alias("reported_company"), F.xxhash64("id").alias("load")
    )


def executed_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_aggregate_join_splits_skewed_partitions(spark):
    skewed_df = make_skewed_names(spark)
    counts_df = skewed_df.groupBy("reported_company").count()
    with changed_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in executed_plan(
            skewed_df.join(counts_df, "reported_company")
        )
        assert "skew=true" in executed_plan(
            skew.join_skewed_aggregate(skewed_df, counts_df, "reported_company")
        )


@pytest.mark.parametrize(
    "model",
    [
        dim_company,
        lambda raw_df, entity_map_df: build_snapshot_fact(
            build_observations(raw_df, entity_map_df)
        ),
        lambda raw_df, entity_map_df: build_snapshot_fact(
            get_observations_for_names(
                raw_df, entity_map_df.toDF("reported_company", "canonical_company")
            )
        ),
    ],
    ids=["dimension", "fact", "fact of some companies"],
)
def test_uses_skew_join_when_entity_map_is_too_large_to_broadcast(spark, model):
    constant_cols = dict(
        zip(
            INPUT_TABLES["raw_extractions"].names,
            map(F.lit, make_figure_row()),
            strict=True,
        )
    )
    varying_cols = {
        "company_name": F.col("reported_company"),
        "source_file": F.hex("load"),
    }
    raw_df = (
        make_skewed_names(spark)
        .withColumns(constant_cols | varying_cols)
        .select(*constant_cols)
    )
    with changed_settings(spark, LARGE_SCALE_CONF):
        plan = executed_plan(
            model(raw_df, make_df(spark, "entity_map", [("hot", "Hot Ltd")]))
        )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_running_total_splits_identical_rows_across_ranges(spark, monkeypatch):
    materialised_dfs = []

    def spy_materialise(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(skew, "materialise", spy_materialise)
    skewed_df = make_skewed_names(spark).withColumn("load", F.lit(0))
    group_sizes_df = skewed_df.groupBy("reported_company").agg(
        F.count("*").alias("group_rows")
    )
    numbered_df = skew.with_exclusive_running_total(
        skewed_df,
        group_sizes_df,
        ["reported_company"],
        ["load"],
        F.lit(1),
        max_group_rows=1000,
    )
    hot_key_rows = numbered_df.filter("reported_company = 'hot'").collect()
    assert sorted(row.total_before for row in hot_key_rows) == list(range(20_000))
    assert (
        materialised_dfs[-1].groupBy("range_no").count().agg(F.max("count")).first()[0]
        < 5000
    )


def test_fact_uses_single_shuffle_with_partial_aggregation_and_column_pruning(
    spark, small_dir
):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(audits.cross_source_conflicts(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_min" in plan
    assert "notes" not in plan and "reported_label" not in plan


def test_metric_and_period_filters_are_pushed_down(spark, small_dir):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(canonical_metric,arr)" in get_physical_plan(
            models.company_metric_history(spark, small_dir)
        )
        assert "EqualTo(period,Q2 2025)" in get_physical_plan(
            models.observation_drilldown(spark, small_dir)
        )


@pytest.mark.parametrize(
    "lookup", [models.company_metric_history, models.observation_drilldown]
)
def test_name_prefix_filter_is_pushed_down(spark, small_dir, lookup):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "3000"}):
        assert "StringStartsWith(company_name,Vel)" in get_physical_plan(
            lookup(spark, small_dir)
        )


@pytest.mark.parametrize("max_names", [0, 1])
def test_name_prefix_lookup_matches_on_canonical_name(spark, max_names):
    raw_df = make_df(
        spark,
        "raw_extractions",
        [
            make_figure_row(company_name=name)
            for name in ("Acme", "Acorn", "Old", "Zed", None)
        ],
    )
    entity_map_df = make_df(spark, "entity_map", [("Old", "Acme"), ("Acorn", "Zed")])
    result_df = get_observations_by_name_prefix(raw_df, entity_map_df, "Ac", max_names)
    assert_same_rows(
        result_df.select("reported_company", "canonical_company"),
        [("Acme", "Acme"), ("Old", "Acme")],
    )


def make_blocking(start_stream):
    return lambda *args: start_stream(*args).awaitTermination()


@pytest.fixture
def largest_shuffle(monkeypatch, capsys):
    """Provide a function that runs a job and returns the largest shuffle row count upstream of its writes."""

    def spy_write(writer, *args, original_write=DataFrameWriter.parquet, **kwargs):
        writer._df.toArrow()
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def measure_largest_shuffle(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", spy_write)
            job(*args)
        return max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
                ),
            )
        )

    return measure_largest_shuffle


def count_shuffled_rows(df, capsys):
    """Return the total row count across all shuffle stages of an already executed query."""
    df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
            ),
        )
    )


def test_key_check_avoids_shuffling_a_row_per_unique_value(spark, monkeypatch, capsys):
    shuffle_row_counts = []
    df_class = type(spark.range(0))

    def spy_collect(df, original_collect=df_class.collect):
        rows = original_collect(df)
        shuffle_row_counts.append(count_shuffled_rows(df, capsys))
        return rows

    monkeypatch.setattr(df_class, "collect", spy_collect)
    assert quality.run_checks(
        quality.Relation("t", spark.range(0, 400_000, numPartitions=2)).key("id")
    ).passed
    assert 0 < sum(shuffle_row_counts) < 40_000


@pytest.mark.parametrize(("values", "n_repeated"), [("abc", 0), ("aaabbc", 2)])
def test_key_check_handles_hash_collisions(spark, monkeypatch, values, n_repeated):
    monkeypatch.setattr(F, "xxhash64", F.length)
    relation = quality.Relation("t", make_df(spark, "c string", list(zip(values))))
    assert [
        result.failures for result in quality.run_checks(relation.key("c")).results
    ] == [0, n_repeated]


def test_skewed_fingerprint_join_is_spread_across_partitions(spark):
    old_df, new_df = (
        spark.range(300).selectExpr(f"id AS {side}_company", "0 AS figures")
        for side in ("old", "new")
    )
    pairs_df = entities.skew_join_companies(
        old_df, new_df, ["figures"], pairs_per_share=1000
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == pairs_df.select("old_company", "new_company").distinct().count()
        == 300**2
    )
    assert max(partition_sizes) < 300**2 / 4


@pytest.mark.parametrize(
    "query",
    [
        extraction.harvest_pairs,
        extraction.flatten_records,
        handover.read_extraction_csv,
    ],
)
def test_large_file_tables_are_parsed_without_a_shuffle(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(tables, "MAX_SPREAD_BYTES", 1000)
    assert "Exchange" not in get_physical_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        analyses.fact_in_usd,
        changes.entity_map_evidence,
        changes.rename_candidates,
        changes.touched_keys,
        extraction.approx_frequent_labels,
        extraction.locate_unverified_values,
        extraction.snapshot_pairs_by_company,
        extraction.unmapped_labels,
    ],
)
def test_matching_uses_equi_joins_without_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(query(spark, small_dir))
    )
