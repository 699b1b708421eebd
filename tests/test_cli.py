"""Tests for the command-line interface. All landing files are synthetic."""

from __future__ import annotations

import pytest

from tests.support.tables import (
    make_match,
    collect_sorted_rows,
    encode_utf16,
    write_source,
)
from touchline.catalog import JOBS
from touchline.cli import main


@pytest.fixture
def places(warehouse, tmp_path):
    source = write_source(
        tmp_path / "source",
        silver_matches=[make_match(1)],
        match_updates=[make_match(2)],
    )
    return ["--source", source, "--warehouse", warehouse.path]


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_run_writes_report_to_output_path(spark, places, tmp_path):
    assert (
        main(["run", "head_to_head", *places, "--output", str(tmp_path / "out")]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "team_a", "wins_a"
    ) == [(1, 1)]


def test_warehouse_commands_end_to_end(warehouse, places):
    assert main(["refresh", *places, "--tables", "fact_matches"]) == 0
    assert warehouse.table_names() == ["fact_matches"]
    assert (
        main(["test", "--warehouse", warehouse.path, "--tables", "fact_matches"]) == 0
    )
    assert (
        main(["daily", *places, "--run-id", "2023-05-01", "--tables", "dim_teams"]) == 0
    )
    assert warehouse.table_names("test_results/")[0] == "test_results/dim_teams"
    assert not warehouse.table("league_table").exists()
    assert main(["daily", *places, "--run-id", "2023-05-02", "--with-updates"]) == 0
    assert (
        main(["publish", "--warehouse", warehouse.path, "--namespace", "from_cli"]) == 0
    )
    assert main(["compact", "--warehouse", warehouse.path, "fact_matches"]) == 0
    assert collect_sorted_rows(
        warehouse.spark.table("from_cli.fact_matches"), "match_src_id"
    ) == [(1,), (2,)]
    assert main(["test", "--warehouse", warehouse.path]) == 0
    warehouse.table("fact_matches").append(warehouse.read("fact_matches"))
    assert main(["test", "--warehouse", warehouse.path]) == 1


def test_quality_gate_sets_exit_code(places, awkward, capsys):
    assert main(["gate", *places]) == 0
    assert main(["gate", *places, "--source", awkward]) == 1
    assert "release refused" in capsys.readouterr().err


def test_ingested_files_are_queryable_with_sql(warehouse, tmp_path, capsys):
    contents = {
        "matches": encode_utf16(
            "match_id,home_team_id,home_team_goals,away_team_goals\r\n1,5,2,0\r\n"
        ),
        "stadiums": "team_id,team_name\n5,União\n".encode(),
    }
    for feed, content in contents.items():
        (tmp_path / "landing" / feed).mkdir(parents=True)
        (tmp_path / "landing" / feed / "first.csv").write_bytes(content)
    warehouse_args = ["--warehouse", warehouse.path]
    assert main(["ingest", "--folder", str(tmp_path / "landing"), *warehouse_args]) == 0
    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "SELECT team_name FROM league_table WHERE total_points = 3",
            ]
        )
        == 0
    )
    assert "União" in capsys.readouterr().out
