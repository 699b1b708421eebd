"""Tests that rerunning a job in the same warehouse after a source change matches a fresh run."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    assert_same_rows,
    day,
    make_landing_file,
    query_duckdb,
    event,
    make_match,
    collect_sorted_rows,
    write_file,
    write_source,
)
from touchline.catalog import JOBS
from touchline.errors import FileOverwrittenError
from touchline.layers.bronze import bronze_load_matches_csv
from touchline.plans.end_to_end import files_to_league_table
from touchline.session import run_concurrently
from touchline.specs import render_spec_sql

INITIAL_ROWS = {
    "silver_matches": [make_match(1), make_match(9)],
    "silver_events": [event(1), event(2, match_id=2), event(9, match_id=9)],
    "match_updates": [make_match(3, ingestion_date=day(2))],
    "event_updates": [event(3, ingestion_date=day(2))],
}
INCREMENTAL_ROWS = {
    "silver_matches": [make_match(4, home=3)],
    "silver_events": [event(4, match_id=4), event(1)],
    "match_updates": [make_match(5, score=(2, 2), ingestion_date=day(3))],
    "event_updates": [event(5, ingestion_date=day(3))],
}
STREAMING_JOBS = [
    name for name in JOBS if name.startswith("stream_") and "landing" not in name
]


def add_file(source: str, table_name: str, rows: list[dict]) -> None:
    write_file(Path(source, f"{table_name}.parquet", "added.parquet"), table_name, rows)


def reshape(source: str, table_name: str, transform, file_pattern: str = "*") -> None:
    for file in Path(source, f"{table_name}.parquet").glob(file_pattern):
        pq.write_table(transform(pq.read_table(file)), file)


def cast_minute_column(data_type: pa.DataType, table: pa.Table) -> pa.Table:
    return table.drop_columns("minute").append_column(
        "minute", table["minute"].cast(data_type)
    )


def run_and_verify_jobs(
    spark, job_names: list[str], source: str, base_dir: Path
) -> None:
    """Run each job in its own warehouse and compare it with its SQL spec on the current source."""
    tasks = (
        partial(JOBS[name], spark, source, str(base_dir / name)) for name in job_names
    )
    for name, result_df in zip(job_names, run_concurrently(spark, tasks), strict=True):
        assert_same_rows(
            collect_sorted_rows(result_df),
            query_duckdb(source, render_spec_sql(name)).fetchall(),
        )


def test_stream_rejects_overwritten_file(spark, warehouse, tmp_path):
    run_live_scores = partial(
        JOBS["stream_live_scores"], spark, str(tmp_path), warehouse.path
    )
    write_file(
        tmp_path / "event_updates.parquet", "event_updates", [event(1), event(2)]
    )
    assert collect_sorted_rows(run_live_scores(), "event_count") == [(2,)]
    write_file(
        tmp_path / "event_updates.parquet", "event_updates", map(event, (1, 2, 3))
    )
    with pytest.raises(FileOverwrittenError, match="event_updates.parquet"):
        run_live_scores()


def test_event_refresh_reflects_updated_inserted_and_deleted_matches(spark, tmp_path):
    run_and_verify_jobs(
        spark,
        ["fact_events"],
        write_source(tmp_path / "source", **INITIAL_ROWS),
        tmp_path,
    )
    updated_rows = INITIAL_ROWS | {
        "silver_matches": [make_match(1, match_season_year=2024), make_match(2)]
    }
    run_and_verify_jobs(
        spark,
        ["fact_events"],
        write_source(tmp_path / "source", **updated_rows),
        tmp_path,
    )


def test_repairs_and_incremental_refreshes_include_new_silver_rows(
    spark, warehouse, tmp_path
):
    source = write_source(tmp_path / "source", **INITIAL_ROWS)
    job_names = ("league_table_incremental_refresh", "fact_events_context_repair")
    for new_rows_by_table in ({}, INCREMENTAL_ROWS):
        for table_name, rows in new_rows_by_table.items():
            add_file(source, table_name, rows)
        run_concurrently(
            spark,
            (partial(JOBS[name], spark, source, warehouse.path) for name in job_names),
        )
    expected_sql = f"WITH matches AS ({render_spec_sql('merged_matches')}) FROM ({render_spec_sql('standings')})"
    assert_same_rows(
        collect_sorted_rows(warehouse.read("standings/table")),
        query_duckdb(source, expected_sql).fetchall(),
    )
    assert collect_sorted_rows(warehouse.read("fact_events"), "event_src_id") == [
        (1,),
        (2,),
        (4,),
        (9,),
    ]


def test_pipeline_includes_existing_and_appended_bronze_matches_after_csv_load(
    spark, warehouse, tmp_path
):
    def make_record(record_id: int) -> dict:
        return {
            "record_id": record_id,
            "match_id": str(record_id),
            "home_team_id": str(record_id),
        }

    files = [make_landing_file("a.csv", "matches", "match_id,home_team_id\n7,7")]
    source = write_source(
        tmp_path / "source", landing_files=files, bronze_matches=[make_record(1)]
    )
    bronze_load_matches_csv(spark, source, warehouse.path)
    standings_df = files_to_league_table(spark, source, warehouse.path)
    assert collect_sorted_rows(standings_df, "team_id") == [(None,), (1,), (7,)]
    add_file(source, "bronze_matches", [make_record(2)])
    standings_df = files_to_league_table(spark, source, warehouse.path)
    assert collect_sorted_rows(standings_df, "team_id") == [(None,), (1,), (2,), (7,)]
    assert warehouse.read("bronze_matches").count() == 3


def test_incremental_load_accepts_reordered_event_columns(spark, tmp_path):
    source = write_source(tmp_path / "source", **INITIAL_ROWS)
    reshape(
        source, "event_updates", lambda table: table.select(table.column_names[::-1])
    )
    run_and_verify_jobs(spark, ["fact_events_incremental"], source, tmp_path)
