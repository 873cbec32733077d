import random

import pytest
from figuremill.operators.fact import DETAIL_COLUMNS, upsert_facts, build_snapshot_fact
from figuremill.operators.observations import build_observations
from figuremill.queries.inputs import Inputs
from tests.support import (
    assert_same_rows,
    day,
    make_figure_row,
    make_df,
    read_table_rows,
)

OWN = "Acme_Q2_2025.pdf"
LATER = "Acme_Q3_2025.pdf"
SNAPSHOT = "Portfolio_Snapshot_Q2_2025.pdf"


def make_observations(spark, rows, entity_map=()):
    return build_observations(
        make_df(spark, "raw_extractions", rows),
        make_df(spark, "entity_map", entity_map),
    )


def get_single_fact(spark, *rows):
    (fact,) = build_snapshot_fact(make_observations(spark, rows)).collect()
    return fact


def test_own_report_takes_precedence_and_other_sources_are_cross_checked(spark):
    fact = get_single_fact(
        spark,
        make_figure_row("3M", SNAPSHOT, day(5)),
        make_figure_row("2M", LATER),
        make_figure_row("1M", OWN),
    )
    assert (fact.value_num, fact.provenance, fact.n_sources, fact.max_loaded_at) == (
        1.0,
        "own_report",
        3,
        day(5),
    )
    assert (
        fact.has_cross_source_check
        and fact.possible_restatement
        and not fact.cross_source_agrees
    )
    assert fact.metric_key == "Acme|Q2 2025|arr"


def test_snapshot_mismatch_flags_conflict_but_not_restatement(spark):
    fact = get_single_fact(
        spark, make_figure_row("3M", SNAPSHOT), make_figure_row("1M", OWN)
    )
    assert not fact.cross_source_agrees and not fact.possible_restatement


def test_cross_source_agreement_compares_numeric_values(spark):
    assert get_single_fact(
        spark,
        make_figure_row("2.0M"),
        make_figure_row("$2M"),
        make_figure_row("2000k"),
        make_figure_row("2%"),
    ).cross_source_agrees
    assert get_single_fact(
        spark, make_figure_row("(0M)"), make_figure_row("0M")
    ).cross_source_agrees


def test_tie_breaking_sorts_nulls_last(spark):
    rows = [
        make_figure_row(reported_label=None, notes="a"),
        make_figure_row(currency=None, notes="b"),
        make_figure_row(),
        make_figure_row(notes="z"),
    ]
    assert get_single_fact(spark, *rows).notes == "z"


@pytest.mark.parametrize(
    "details", [(), ("reported_label",), ("currency",), ("verification",)]
)
def test_pruning_detail_columns_preserves_other_columns(spark, awkward_dir, details):
    inputs = Inputs(spark, awkward_dir)
    pruned_df = inputs.fact(*details)
    assert_same_rows(pruned_df, inputs.fact(*DETAIL_COLUMNS).select(*pruned_df.columns))


def test_incremental_upserts_match_full_rebuild(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "raw_extractions")
    entity_map = read_table_rows(awkward_dir, "entity_map")
    random.Random(5).shuffle(rows)
    batch1_df, batch2_df, batch3_df = (
        make_observations(spark, rows[offset::3], entity_map) for offset in range(3)
    )
    upserted_df = upsert_facts(
        upsert_facts(build_snapshot_fact(batch1_df), batch2_df), batch3_df
    )
    assert_same_rows(upserted_df, Inputs(spark, awkward_dir).fact(*DETAIL_COLUMNS))
