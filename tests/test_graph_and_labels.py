import random

import pytest

from figuremill.operators import entities, graph, labels, renamed_labels
from figuremill.queries import extraction
from figuremill.queries.inputs import Inputs
from figuremill.queries.sql import statement
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    run_sql,
    read_table_rows,
    write_tables,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_nearest_alias(label, aliases):
    candidates = [
        (edit_distance(label, alias), alias, metric)
        for alias, metric, _ in aliases
        if abs(len(alias) - len(label)) <= 3
    ]
    distance, alias, metric = min(candidates, default=(4, None, None))
    return (alias, distance, metric) if distance <= 3 else (None, None, None)


def test_resolves_long_rename_chains_and_detects_cycles(spark):
    rng = random.Random(2)
    renames = {f"n{n}": f"n{n + 1}" for n in range(300)} | {
        f"r{n}": f"r{rng.randrange(210)}" for n in range(200)
    }
    renames |= {f"c{n}": f"c{(n + 1) % 4}" for n in range(4)} | {
        "into": "c0",
        "self": "self",
        "to self": "self",
    }

    def resolve_chain(name):
        for hops in range(len(renames) + 1):
            if renames.get(name, name) == name:
                return name, hops, False
            name = renames[name]
        return None, None, True

    resolved_df = entities.resolve_rename_chains(
        make_df(spark, "entity_map", list(renames.items()))
    )
    assert_same_rows(resolved_df, [(name, *resolve_chain(name)) for name in renames])


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(4)
    path = rng.sample(range(400), 400)
    edges = [*zip(path, path[1:], strict=False), *[(1000, n) for n in range(900, 1100)]]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        graph.connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_label_linking_matches_all_pairs_reference(spark, tmp_path):
    rng = random.Random(6)

    def generate_table_text():
        return "Q1 2020\n" + "".join(
            f"Row {row}\n{rng.randrange(3)}\n"
            for row in rng.sample("abcdefg", rng.randint(2, 6))
        )

    file_names = [
        f"Firm{firm}_Q{quarter}_2021.pdf"
        for firm in range(150)
        for quarter in range(1, rng.randint(3, 5))
    ]
    data_dir = write_tables(
        tmp_path,
        report_files=[(name, [generate_table_text()], day(0)) for name in file_names],
    )
    _, expected = run_sql(data_dir, statement("link_renamed_labels"))
    assert {row[-1] for row in expected} >= {1, 2, 3, 4}
    assert_same_rows(extraction.link_renamed_labels(spark, data_dir), expected)


def test_links_many_labels_sharing_a_value_without_pairwise_join(spark, tmp_path):
    def make_report(quarter, rows):
        return (
            f"Firm_Q{quarter}_2021.pdf",
            ["Q1 2020\n" + "".join(f"Row {row}\n0\n" for row in rows)],
            day(0),
        )

    data_dir = write_tables(
        tmp_path,
        report_files=[
            make_report(1, range(40_000)),
            make_report(2, range(20_000, 60_000)),
        ],
    )
    group_sizes_df = (
        extraction.link_renamed_labels(spark, data_dir).groupBy("group_size").count()
    )
    assert_same_rows(group_sizes_df, [(1, 20_000), (40_000, 40_000)])


@pytest.mark.parametrize("n_reports", [1, 2])
def test_labels_with_overlapping_but_distinct_report_sets_need_few_comparisons(
    spark, tmp_path, monkeypatch, n_reports
):
    def make_report(name, period, rows):
        return (
            f"Firm_{name}.pdf",
            [f"{period}\n" + "".join(f"Row {row}\n0\n" for row in rows)],
            day(0),
        )

    def overlap_spy(candidates_df, usage_df, with_overlap=renamed_labels._with_overlap):
        candidate_counts.append(candidates_df.count())
        return with_overlap(candidates_df, usage_df)

    candidate_counts = []
    reports = [make_report(f"Q1_{3000 + row}", "Metric", [row]) for row in range(400)]
    reports += [
        make_report(f"Q{n + 1}_2021", "Q1 2020", range(n, 400, n_reports))
        for n in range(n_reports)
    ]
    monkeypatch.setattr(renamed_labels, "_with_overlap", overlap_spy)
    linked_df = extraction.link_renamed_labels(
        spark, write_tables(tmp_path, report_files=reports)
    )
    assert_same_rows(
        linked_df.groupBy("group_size").count(), [(1 if n_reports == 1 else 400, 400)]
    )
    assert sum(candidate_counts) < 1.5 * 400


def test_nearest_aliases_match_brute_force(spark):
    rng = random.Random(8)

    def generate_labels(count):
        return sorted(
            {
                "".join(rng.choices("abé\U0001d11e ", k=rng.randint(0, 14)))
                for _ in range(count)
            }
        )

    aliases = [(alias, f"metric {alias}", 1) for alias in generate_labels(60)]
    query_labels = generate_labels(1500)
    matches_df = labels.find_nearest_aliases(
        make_df(spark, "label_norm string", list(zip(query_labels))),
        make_df(spark, "label_aliases", aliases),
        3,
    )
    expected = [(label, *find_nearest_alias(label, aliases)) for label in query_labels]
    assert_same_rows(matches_df, [row for row in expected if row[1] is not None])


def test_unmapped_labels_include_counts_and_nearest_alias(spark, data_dir):
    counts_sql = f"""
        SELECT label_norm, count(*), count(DISTINCT source_file)
        FROM ({statement("normalised_pairs")}) ANTI JOIN label_aliases USING (label_norm) GROUP BY ALL"""
    aliases = read_table_rows(data_dir, "label_aliases")
    expected = [
        (*row, *find_nearest_alias(row[0], aliases))
        for row in run_sql(data_dir, counts_sql)[1]
    ]
    assert_same_rows(extraction.unmapped_labels(spark, data_dir), expected)


def test_name_lookup_and_name_scan_find_the_same_evidence(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    tables = inputs["entity_map"], inputs["raw_extractions"], inputs["document_notes"]
    _, expected = run_sql(data_dir, statement("entity_map_evidence"))
    for max_names_to_scan in (0, 1):
        assert_same_rows(
            entities.entity_map_evidence(*tables, max_names_to_scan), expected
        )
