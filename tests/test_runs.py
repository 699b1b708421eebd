"""Tests for multi-table pipeline runs from landing files to gold, including restarts."""

from __future__ import annotations

import pytest

from tests.support import plain_landing as plain
from tests.support.outages import outage_at
from tests.support.tables import (
    assert_same_rows,
    day,
    query_duckdb,
    event,
    make_match,
    read_rows,
    collect_sorted_rows,
    write_source,
)
from touchline.gold import jobs
from touchline.gold.star import MODELS
from touchline.plans import end_to_end
from touchline.sources import schemas
from touchline.sources.inputs import read_silver
from touchline.specs import render_spec_sql

VALID_TABLES = {
    "silver_teams": [{"team_id": 1}, {"team_id": 2}],
    "silver_matches": [make_match(1)],
    "silver_events": [event(1)],
    "match_updates": [make_match(2, score=(0, 3))],
    "event_updates": [event(2, match_id=2, player_id="9", ingestion_date=day(2))],
}


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a factory for valid silver tables and updates, with optional table overrides."""

    def make_inputs(**overrides):
        source = write_source(tmp_path / "source", **{**VALID_TABLES, **overrides})
        return read_silver(spark, source), jobs.read_updates(spark, source)

    return make_inputs


def get_table_versions(warehouse, table_names=MODELS):
    return {name: warehouse.table(name).version() for name in table_names}


def make_raw_records(records, id_offset=0):
    """Convert parsed records to bronze records with sequential IDs in arrival order."""
    metadata = {"source_file": "any", "ingestion_date": day(10_000)}
    return [
        {**metadata, **record, "record_id": n}
        for n, record in enumerate(records, id_offset + 1)
    ]


def parse_match_records(files):
    return [
        values for *_, values in plain.parse_csv_records(files, "matches") if values
    ]


def with_text_ids(value):
    if isinstance(value, list):
        return list(map(with_text_ids, value))
    if not isinstance(value, dict):
        return value
    return {
        name: (
            plain.get_nested_text(value, name)
            if name.endswith("id")
            else with_text_ids(field_value)
        )
        for name, field_value in value.items()
    }


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_files_to_league_table_recovers_after_failure(
    request, spark, warehouse, tmp_path, data
):
    source = request.getfixturevalue(data)
    existing_records = read_rows(source, "bronze_matches")
    max_record_id = max(record["record_id"] for record in existing_records)
    new_records = make_raw_records(
        parse_match_records(read_rows(source, "landing_files")), max_record_id
    )
    expected = query_duckdb(
        write_source(tmp_path / "plain", bronze_matches=existing_records + new_records),
        f"WITH matches AS ({render_spec_sql('silver_build_matches')}) FROM ({render_spec_sql('standings')})",
    ).fetchall()
    with outage_at("by_source_id/fact_matches"):
        end_to_end.files_to_league_table(spark, source, warehouse.path)
    for run_number in (1, 2):
        standings_df = end_to_end.files_to_league_table(spark, source, warehouse.path)
        assert_same_rows(collect_sorted_rows(standings_df), expected)
        assert warehouse.table("silver_matches").version() == run_number


def write_reference_silver(files, output_dir):
    """Write a source with the silver tables expected from these landing files, without Spark."""
    payloads = [
        {"payload": line}
        for _, _, line, _ in plain.parse_json_records(files, "players")
    ]
    delivered_at = {file["file_path"]: file["delivered_at"] for file in files}
    documents = [
        {**document, "ingestion_date": delivered_at[path]}
        for path, _, _, document in plain.parse_json_records(files, "events")
        if document
    ]
    bronze_source = write_source(
        output_dir / "raw",
        bronze_matches=make_raw_records(parse_match_records(files)),
        bronze_players=make_raw_records(payloads),
        bronze_events=make_raw_records(with_text_ids(documents)),
    )
    edition_key = ["tournament_id", "season_year"]
    return write_source(
        output_dir / "trusted",
        silver_teams=plain.build_silver_rows(
            files, "stadiums", schemas.TEAM_FIELDS, ["team_id"]
        ),
        silver_stadiums=plain.build_silver_rows(
            files, "stadiums", schemas.STADIUM_FIELDS, ["stadium_id"]
        ),
        silver_tournaments=plain.build_silver_rows(
            files, "tournaments", schemas.TOURNAMENT_FIELDS, edition_key
        ),
        **{
            f"silver_{feed}": (
                query_duckdb(bronze_source, render_spec_sql(f"silver_build_{feed}"))
                .to_arrow_table()
                .to_pylist()
            )
            for feed in ("matches", "players", "events")
        },
    )
