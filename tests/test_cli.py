"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.example import LANDING_ROWS, EXPECTED_ROWS, collect_tables
from tests.rows import collect_sorted_rows
from tunetrail.cli import LANDING_JOBS, main
from tunetrail.schemas import PLAYS
from tunetrail.sources.landing import LandingZone
from tunetrail.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse, monkeypatch):
    monkeypatch.setattr("tunetrail.cli.build_session", lambda: warehouse.spark)
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_maintenance_finds_nothing_to_correct_after_a_clean_load(
    run, warehouse, tables
):
    run("setup", "--source", tables(**EXPECTED_ROWS))
    for command in LANDING_JOBS:
        run(command, "--landing", tables(**LANDING_ROWS))
    run("update-reach")
    assert collect_tables(warehouse) == EXPECTED_ROWS
    run("reconcile-genres")
    assert collect_tables(warehouse)["artist_data"][0] == ("a1", "A1", "indie, rock")


def test_query_accepts_parameter_overrides(spark, run, tables, tmp_path):
    run("setup", "--source", tables(**EXPECTED_ROWS))
    run(
        "query",
        "frequent_artist_sets",
        "--set",
        "min_baskets=2",
        "--output",
        tmp_path / "sets",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "sets"))) == [
        ("a1", "a2", "", 2, 1.0)
    ]


def test_lists_superseded_versions_after_overwrite(run, warehouse, tables, capsys):
    run("setup", "--source", tables(**EXPECTED_ROWS))
    warehouse.table(PLAYS).replace(warehouse.read(PLAYS))
    run("superseded")
    assert capsys.readouterr().out == f"file:{warehouse.root}/plays/version=000000000\n"


@pytest.mark.parametrize(
    "words",
    [
        ["ingest"],
        ["sync"],
        ["export"],
        ["query", "nonsense"],
        ["query", "genre_pairs", "--set", "size=1"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, words):
    with pytest.raises(SystemExit) as exc_info:
        run(*words)
    assert exc_info.value.code == 2
