import random
from collections import Counter

from figuremill.llm import queries
from figuremill.llm.sharding import assign_shards, build_group_edges, write_shards
from tests.llm.corpus import documents, read_table_rows
from tests.support import assert_same_rows, make_df


def collect_shard_assignments(spark, items, edges, **options):
    items = make_df(spark, "doc_id long, size long", items)
    edges = make_df(spark, "a long, b long", edges)
    return assign_shards(items, edges, **options).collect()


def get_shard_sizes(assignments):
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size or 0
    return sizes


def test_duplicate_texts_share_a_shard(spark, medium_dir):
    shard_by_doc = dict(
        queries.balanced_shards(spark, medium_dir).select("doc_id", "shard").collect()
    )
    rows = read_table_rows(medium_dir)
    assert (
        len({(text, shard_by_doc[doc_id]) for doc_id, text, *_ in rows})
        == len({row[1] for row in rows})
        < len(rows)
    )


def test_colocates_communities_even_without_isolated_documents(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(2000)
        for _ in range(5)
    ]
    assignments = collect_shard_assignments(
        spark,
        [(node, rng.randint(1, 9)) for node in range(2000)],
        edges,
        n_shards=4,
        slack=0.03,
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.05 * len(edges)
    assert (
        max(get_shard_sizes(assignments).values())
        <= 1.03 * get_shard_sizes(assignments).total() / 4
    )


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark):
    items_df = make_df(
        spark,
        "doc_id long, size long, kind long",
        [(n, 10, None if n % 3 else 0) for n in range(6000)],
    )
    assignments = assign_shards(items_df, build_group_edges(items_df, "kind")).collect()
    assert (
        0.99 * 7500 <= min(get_shard_sizes(assignments).values())
        and max(get_shard_sizes(assignments).values()) <= 1.01 * 7500
    )
    assert (
        max(Counter(row.shard for row in assignments if row.kind == 0).values()) > 700
    )


def test_tolerates_degenerate_edges_and_null_sizes_and_preserves_extra_columns(spark):
    rows = [
        (1, 5, "x"),
        (1, 5, "y"),
        (2, None, "z"),
        (None, 3, None),
        *[(n, 10, "") for n in range(3, 30)],
    ]
    items_df = make_df(spark, "doc_id long, size long, node string", rows).selectExpr(
        "*", "'old' AS shard"
    )
    edges_df = make_df(
        spark,
        "a long, b long",
        [(1, 2), (2, 1), (1, 2), (3, 3), (4, 99), (None, 5), (None, None)],
    )
    assignments = assign_shards(items_df, edges_df, n_shards=3).collect()
    assert_same_rows([row[:3] for row in assignments], rows)
    assert len({row.shard for row in assignments if row.doc_id in (1, 2)}) == 1


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    docs_df = documents(
        spark, [*[(n, f"text {n}") for n in range(40)], (None, None), (7, "text 7")]
    )
    assignments_df = assign_shards(
        docs_df.selectExpr("doc_id", "n_chars AS size"),
        make_df(spark, "a long, b long", []),
        2,
    )
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"), slots_per_file=8)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(docs_df.columns), docs_df)
    assert_same_rows(
        *(
            df.filter("doc_id != 7").select("doc_id", "shard", "slot")
            for df in (written_df, assignments_df)
        )
    )
    for path in written_df.inputFiles():
        slots = [row.slot for row in spark.read.parquet(path).collect()]
        assert slots == sorted(slots)
