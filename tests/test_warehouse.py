from types import SimpleNamespace

import pytest

from figuremill.plans.parallel import run_in_parallel
from figuremill.sources import scratch
from figuremill.sources.filesystem import FileSystem
from figuremill.sources.warehouse import TableLayout, Warehouse
from tests.support import assert_same_rows, make_df

NAME_KEYED_LAYOUT = TableLayout(["name"], dated_by="name")


def make_values_df(spark, **values):
    return make_df(spark, "name string, value int", list(values.items()))


def read_committed(warehouse, table):
    """Return the table's committed rows as a dict, read through a new Warehouse instance."""
    return dict(Warehouse(warehouse.spark, warehouse.root).read(table).collect())


def test_transaction_commits_atomically(spark, warehouse):
    warehouse.replace("one", make_values_df(spark, a=1))
    with warehouse.transaction():
        warehouse.append("one", make_values_df(spark, b=2))
        warehouse.replace("two", make_values_df(spark, c=3))
        warehouse.progress["step"] = 1
        reader = Warehouse(spark, warehouse.root)
        assert (
            reader.table_names,
            reader.progress,
            read_committed(warehouse, "one"),
        ) == (["one"], {}, {"a": 1})
    assert (read_committed(warehouse, "one"), read_committed(warehouse, "two")) == (
        {"a": 1, "b": 2},
        {"c": 3},
    )
    assert Warehouse(spark, warehouse.root).progress == {"step": 1}


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.replace("one", make_values_df(spark, a=1), NAME_KEYED_LAYOUT)
    with pytest.raises(InterruptedError), warehouse.transaction():
        warehouse.upsert(
            "one", ["undated"], make_values_df(spark, a=2), make_values_df(spark, a=2)
        )
        warehouse.progress["step"] = 1
        raise InterruptedError
    assert (
        dict(warehouse.read("one").collect())
        == read_committed(warehouse, "one")
        == {"a": 1}
    )
    assert (warehouse.version, warehouse.progress) == (1, {})


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace("one", make_values_df(spark, a=1))
    warehouse.replace("one", snapshot_df.selectExpr("name", "value + 1 AS value"))
    assert (dict(snapshot_df.collect()), read_committed(warehouse, "one")) == (
        {"a": 1},
        {"a": 2},
    )
    assert dict(spark.read.parquet(*warehouse.folders_in_use("one")).collect()) == {
        "a": 2
    }


def test_upsert_updates_inserts_and_deletes_without_rewriting_other_partitions(
    spark, warehouse
):
    warehouse.replace(
        "one",
        make_values_df(spark, a_Q1_2024=1, b_Q1_2024=1, c_Q2_2024=1, d_Q3_2024=1, e=1),
        NAME_KEYED_LAYOUT,
    )
    original_paths = warehouse.folders_in_use("one")
    updates_df = make_values_df(spark, a_Q1_2024=2, f_2025_Q1=2)
    keys_df = updates_df.union(make_values_df(spark, c_Q2_2024=None))
    assert sorted(quarters := warehouse.quarters_of("one", keys_df)) == [
        "2024Q1",
        "2024Q2",
        "2025Q1",
    ]
    warehouse.upsert("one", quarters, keys_df, updates_df)
    assert read_committed(warehouse, "one") == {
        "a_Q1_2024": 2,
        "b_Q1_2024": 1,
        "d_Q3_2024": 1,
        "e": 1,
        "f_2025_Q1": 2,
    }
    unchanged_paths = set(original_paths) & set(warehouse.folders_in_use("one"))
    assert {path.rpartition("=")[2] for path in unchanged_paths} == {
        "2024Q3",
        "undated",
    }
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    "max_words", [1, 2**19], ids=["crowded filter", "roomy filter"]
)
def test_upsert_removes_exactly_the_given_keys_from_large_partitions(
    spark, warehouse, monkeypatch, max_words
):
    monkeypatch.setattr("figuremill.sources.warehouse.LARGE_QUARTER_BYTES", 1500)
    monkeypatch.setattr("figuremill.sources.key_filter.MAX_WORDS", max_words)
    schema = "name string, value int"
    rows = [
        (f"{n}_{suffix}", n)
        for suffix in ("Q1_2024", "Q2_2024", "undated")
        for n in range(400)
    ]
    rows += [*rows[:2], (None, 1), ("a_Q3_2024", 0), ("b_Q3_2024", 1)]
    deleted_rows = [row for row in rows if row[1] % 10 == 0 or "Q2" in str(row[0])]
    upserted_rows = [("0_Q1_2024", -1), ("c_Q4_2024", -1)]
    keys_df = make_df(spark, schema, [*deleted_rows, *upserted_rows, (None, 0)])
    warehouse.replace("one", make_df(spark, schema, rows), NAME_KEYED_LAYOUT)
    quarters = warehouse.quarters_of("one", keys_df)
    assert_same_rows(warehouse.read_keys("one", quarters, keys_df), deleted_rows)
    warehouse.upsert("one", quarters, keys_df, make_df(spark, schema, upserted_rows))
    assert_same_rows(
        Warehouse(spark, warehouse.root).read("one"),
        [row for row in rows if row not in deleted_rows] + upserted_rows,
    )


def test_replace_quarters_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.replace("one", make_values_df(spark, a_Q1_2024=1), NAME_KEYED_LAYOUT)
    with pytest.raises(ValueError, match="2024Q1"):
        warehouse.replace_quarters(
            "one", ["2024Q2"], make_values_df(spark, b_Q1_2024=2)
        )
    assert read_committed(warehouse, "one") == {"a_Q1_2024": 1}


def test_delete_rewrites_only_batches_with_matching_rows(spark, warehouse):
    warehouse.replace("one", make_values_df(spark, a=1, b=2))
    warehouse.append("one", make_values_df(spark, c=3))
    _, unchanged_path = warehouse.folders_in_use("one")
    assert dict(
        warehouse.delete(
            "one", make_values_df(spark, a=0, x=0).select("name")
        ).collect()
    ) == {"a": 1}
    assert (
        read_committed(warehouse, "one") == {"b": 2, "c": 3}
        and warehouse.folders_in_use("one")[0] == unchanged_path
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("one", make_values_df(spark, a=1))
    for schema in (
        "name string",
        "name string, value string",
        "name string, value int, more int",
    ):
        with pytest.raises(ValueError, match="columns"):
            warehouse.append("one", make_df(spark, schema, []))


def test_stale_writer_fails_on_commit_conflict(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root)
    warehouse.replace("one", make_values_df(spark, a=1))
    with pytest.raises(FileExistsError):
        stale_writer.replace("one", make_values_df(spark, a=2))
    assert read_committed(warehouse, "one") == {"a": 1}


def test_new_reader_loads_latest_commit(spark, warehouse):
    for step in range(1, 20):
        with warehouse.transaction():
            warehouse.progress["step"] = step
        assert Warehouse(spark, warehouse.root).progress == {"step": step}


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    def write_scratch_file():
        return scratch.materialise(make_values_df(spark, a=1)).inputFiles()[0]

    retained_path = write_scratch_file()
    with scratch.short_lived_scratch(spark):
        temp_paths = [write_scratch_file(), *run_in_parallel(spark, write_scratch_file)]
    assert [
        FileSystem(spark, retained_path).exists(path)
        for path in (retained_path, *temp_paths)
    ] == [True, False, False]


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_dir(make_fake_session("local[2]", None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(make_fake_session(master, None))
