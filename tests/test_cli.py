"""Tests for the command-line interface. All reports in this module are synthetic."""

import json
import re

import pytest

from figuremill import cli

REPORT_LINES = [
    "Blue Heron Ltd",
    "Metric",
    "Q2 2025",
    "Q1 2025",
    "Closing ARR",
    "$9.1M",
    "$8.7M",
    "Burn",
    "($250k)",
    "($0.3M)",
]
EXPECTED_REVIEW_ROWS = [
    ("Heron Group", "Q1 2025", "USD", 8.7, -0.3),
    ("Heron Group", "Q2 2025", "USD", 9.1, -0.25),
]


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that resolves ``@name`` arguments to paths under ``tmp_path``."""
    (tmp_path / "map.csv").write_text(
        "reported_name,canonical_company\nBlue Heron Ltd,Heron Group\n"
    )
    (tmp_path / "metrics.csv").write_text(
        "canonical_metric,metric_type,expected_unit\narr,financial,currency_m\n"
    )
    (tmp_path / "aliases.csv").write_text(
        "label_norm,canonical_metric,priority\nclosing arr,arr,1\nburn,monthly_net_burn,1\n"
    )
    (tmp_path / "in").mkdir()

    def run_cli(command_line, *extra_args):
        command_line = command_line.replace(
            "LOOKUPS", "--entity-map @map.csv --metric-dictionary @metrics.csv"
        )
        return cli.main(
            [
                *[
                    str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                    for arg in command_line.split()
                ],
                *extra_args,
            ]
        )

    return run_cli


def test_limit_shows_first_rows_ordered_by_file_name(command, tmp_path, capsys):
    for name in "dbeac":
        (tmp_path / "in" / f"{name}.csv").write_text("no,header\n")
    assert command("load --warehouse @w --csv @in --limit 3") == 0
    assert re.findall(r"(\w)\.csv", capsys.readouterr().out) == ["a", "b", "c"]


def test_failed_check_returns_nonzero_exit_code(command, tmp_path, capsys):
    (tmp_path / "map.csv").write_text("reported_name,canonical_company\nA,\n")
    assert command("build --warehouse @w LOOKUPS") == 1
    assert "not_null on entity_map.canonical_company" in capsys.readouterr().err
