import pytest

from figuremill.operators import quality
from figuremill.operators.fact import build_snapshot_fact
from figuremill.plans import build, extract, load
from figuremill.plans.export import read_export
from figuremill.queries.audits import quality_verdict
from figuremill.queries.inputs import Inputs
from figuremill.queries.sql import statement
from figuremill.schemas import DOCUMENT_NOTES, RAW_EXTRACTIONS
from figuremill.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    make_figure_row,
    make_df,
    collect_rows,
    run_sql,
    read_table_rows,
)

METRIC_DICTIONARY_ROWS = [("arr", "financial", "currency_m")]


def load_delivery_rows(warehouse, *rows):
    return load.load_deliveries(
        warehouse,
        {RAW_EXTRACTIONS: make_df(warehouse.spark, "incoming_extractions", rows)},
    )


def run_build(warehouse, entity_map=(), dictionary=METRIC_DICTIONARY_ROWS):
    spark = warehouse.spark
    return build.build(
        warehouse,
        make_df(spark, "entity_map", entity_map),
        make_df(spark, "metric_dictionary", dictionary),
    )


def get_failed_checks(warehouse):
    results_df = Warehouse(warehouse.spark, warehouse.root).read(build.CHECK_RESULTS)
    return collect_rows(
        results_df.filter("failures > 0").select(
            "relation_name", "check_name", "status"
        )
    )


def test_load_is_idempotent_per_source_file(warehouse):
    rows = [make_figure_row(file="a", at=day(1))] * 2 + [
        make_figure_row("2M", "a", day(2)),
        make_figure_row(file="b", at=day(2)),
    ]
    summary_df = load_delivery_rows(warehouse, *rows).drop("target_table")
    assert_same_rows(summary_df, [(day(1), 2, 0, 1, 2), (day(2), 1, 1, 1, 3)])

    version = warehouse.version
    assert_same_rows(
        load_delivery_rows(warehouse, *rows).drop("target_table"),
        [(day(1), 0, 2, 0, 3), (day(2), 0, 2, 0, 3)],
    )
    assert warehouse.version == version
    assert_same_rows(warehouse.read(RAW_EXTRACTIONS), [*rows[:2], rows[3]])


def test_invalid_batch_aborts_load_for_all_tables(spark, warehouse):
    figures_df = make_df(spark, "incoming_extractions", [make_figure_row()])
    notes_df = make_df(spark, "incoming_notes", [("a", "entity_notes", "x", day(0))])
    with pytest.raises(ValueError, match="columns"):
        load.load_deliveries(
            warehouse,
            {
                RAW_EXTRACTIONS: figures_df,
                DOCUMENT_NOTES: notes_df.withColumnRenamed("note", "text"),
            },
        )
    with pytest.raises(Exception, match="needs a source_file"):
        load_delivery_rows(warehouse, make_figure_row(), make_figure_row(file=None))
    assert Warehouse(spark, warehouse.root).table_names == []


def test_load_skips_files_already_appended_directly(spark, warehouse):
    load_delivery_rows(warehouse, make_figure_row(file="a"))
    load.append_loaded_rows(
        warehouse,
        RAW_EXTRACTIONS,
        make_df(spark, RAW_EXTRACTIONS, [make_figure_row(file="b")]),
    )
    assert (
        load_delivery_rows(
            warehouse,
            make_figure_row(file="a"),
            make_figure_row(file="b"),
            make_figure_row(file="c"),
        )
        .first()
        .n_inserted
        == 1
    )


def test_build_fails_when_all_rows_are_quarantined(warehouse):
    load_delivery_rows(warehouse, make_figure_row("n/a"))
    assert str(run_build(warehouse)).startswith("failed; 1 of 1 rows quarantined")


def test_checks_count_null_rows_duplicate_values_and_unaccepted_values(spark):
    relation = quality.Relation(
        "t",
        make_df(spark, "c string", [(value,) for value in (None, None, *"aaabbcd")]),
    )
    verdict = quality.run_checks(
        [
            relation.not_null("c"),
            relation.unique("c"),
            relation.accepted_values("c", ["d"]),
        ]
    )
    assert [result.failures for result in verdict.results] == [
        2,
        2,
        3,
    ] and not verdict.passed


def test_quality_suite_reports_overall_pass_or_fail(spark, awkward_dir, empty_dir):
    assert not quality_verdict(spark, awkward_dir).passed
    assert quality_verdict(spark, empty_dir).passed


def test_extraction_is_idempotent_and_tables_match_exports(
    spark, warehouse, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    for _ in range(2):
        graded_df = extract.extract(warehouse, inputs.documents(), inputs.answers())
        load_timestamps = set()
        for table in (RAW_EXTRACTIONS, DOCUMENT_NOTES):
            assert_same_rows(
                warehouse.read(table).drop("loaded_at"), read_export(warehouse, table)
            )
            load_timestamps |= {
                row.loaded_at for row in warehouse.read(table).collect()
            }
        assert (
            len(load_timestamps) == 1
            and warehouse.read(RAW_EXTRACTIONS).count() == graded_df.count()
        )

    statuses = {
        row[0]: row[1] for row in run_sql(awkward_dir, statement("validate_records"))[1]
    }
    reports = {
        row[0]
        for row in read_table_rows(awkward_dir, "report_files")
        if row[0].endswith(".pdf")
    }
    reasons = dict.fromkeys(reports - set(statuses), "no_record") | dict.fromkeys(
        set(statuses) - reports, "no_report"
    )
    reasons |= {name: status for name, status in statuses.items() if status != "ok"}
    assert (
        dict(
            warehouse.read(extract.SET_ASIDE).select("source_file", "reason").collect()
        )
        == reasons
    )
    n_unconfirmed = (
        warehouse.read(extract.TIER_COUNTS)
        .selectExpr("sum(n_claims - n_pair)")
        .first()[0]
    )
    assert warehouse.read(extract.TO_REVIEW).count() == n_unconfirmed > 0
