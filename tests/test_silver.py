"""Tests for rejected records in the silver layer. The invalid records here are synthetic."""

from __future__ import annotations

from collections import Counter

from tests.support.outages import outage_at
from tests.support.tables import (
    day,
    make_landing_file,
    read_rows,
    collect_sorted_rows,
    write_source,
)
from touchline.layers import silver
from touchline.quality.lineage import silver_record_lineage


def make_raw_record(record_number, **fields):
    return {
        "record_id": record_number,
        "source_file": f"f{record_number}",
        "ingestion_date": day(1),
        **fields,
    }


def test_rejected_matches_preserve_raw_values(spark, warehouse, tmp_path):
    records = [
        make_raw_record(1, match_id=" 5.0"),
        make_raw_record(2, match_id="5x", match_referee=" A "),
    ]
    source = write_source(tmp_path, bronze_matches=records)
    assert collect_sorted_rows(
        silver.silver_build_matches(spark, source, warehouse.path), "match_id"
    ) == [(5,)]
    rejected_df = warehouse.read("rejected/silver_matches")
    assert collect_sorted_rows(rejected_df, "match_id", "match_referee", "reason") == [
        ("5x", " A ", "no usable match_id")
    ]


def test_malformed_payloads_and_invalid_keys_have_distinct_rejection_reasons(
    spark, warehouse, tmp_path
):
    payloads = [
        '{"player": {"id": 7}}',
        '{"player": {"id": "x"}}',
        '{"player": {"id": 8',
        None,
    ]
    records = [
        make_raw_record(record_id, payload=payload)
        for record_id, payload in enumerate(payloads)
    ]
    source = write_source(tmp_path, bronze_players=records)
    silver.silver_build_players(spark, source, warehouse.path)
    assert collect_sorted_rows(
        warehouse.read("rejected/silver_players"), "record_id", "reason"
    ) == [
        (1, "no usable player_id"),
        (2, "malformed record"),
        (3, "malformed record"),
    ]


def test_events_keep_names_and_are_retained_when_missing_from_later_document(
    spark, warehouse, tmp_path
):
    initial_events = [
        {"id": "1", "team": {"name": "Alfa"}},
        {"id": "2", "type": "Goal"},
        {"id": "?"},
    ]
    records = [
        make_raw_record(1, events=initial_events),
        make_raw_record(2, events=[{"id": "2"}, {"id": "2", "type": "Var"}]),
    ]
    silver.silver_build_events(
        spark, write_source(tmp_path, bronze_events=records), warehouse.path
    )
    events_df = warehouse.read("silver_events")
    assert collect_sorted_rows(
        events_df, "event_sk", "team_name", "event_type", "source_file"
    ) == [
        (1, "Alfa", None, "f1"),
        (2, None, "Var", "f2"),
    ]
    assert collect_sorted_rows(
        warehouse.read("rejected/silver_events"), "event.id"
    ) == [("?",)]


def test_invalid_team_lines_are_rejected_with_raw_text_when_malformed(
    spark, warehouse, tmp_path
):
    file = make_landing_file(
        "s.csv", "stadiums", 'team_id,team_name\n1,Alfa\n2,"Beta\nN/A,Gama'
    )
    silver.silver_build_teams(
        spark, write_source(tmp_path, landing_files=[file]), warehouse.path
    )
    assert collect_sorted_rows(
        warehouse.read("rejected/silver_teams"), "line_no", "raw_line", "reason"
    ) == [
        (3, '2,"Beta', "malformed record"),
        (4, None, "no usable team_id"),
    ]


def test_interrupted_build_leaves_previous_version_readable(spark, warehouse, tmp_path):
    old_source = write_source(
        tmp_path / "old", bronze_matches=[make_raw_record(1, match_id="1")]
    )
    new_source = write_source(
        tmp_path / "new", bronze_matches=[make_raw_record(1, match_id="2")]
    )
    silver.silver_build_matches(spark, old_source, warehouse.path)
    with outage_at("silver_matches"):
        silver.silver_build_matches(spark, new_source, warehouse.path)
    assert collect_sorted_rows(warehouse.read("silver_matches"), "match_id") == [(1,)]


def test_lineage_counts_reconcile_with_bronze_and_silver_tables(
    spark, warehouse, awkward
):
    expected = []
    for feed, build_silver in {
        "matches": silver.silver_build_matches,
        "players": silver.silver_build_players,
        "events": silver.silver_build_events,
    }.items():
        build_silver(spark, awkward, warehouse.path)
        table_name, received = f"silver_{feed}", Counter()
        for record in read_rows(awkward, f"bronze_{feed}"):
            received[record["source_file"]] += (
                len(record["events"] or []) if feed == "events" else 1
            )
        accepted, rejected = (
            Counter(row["source_file"] for row in warehouse.read(name).collect())
            for name in (table_name, f"rejected/{table_name}")
        )
        superseded = received - accepted - rejected
        expected += [
            (table_name, f, received[f], rejected[f], superseded[f], accepted[f])
            for f in +received
        ]
    assert collect_sorted_rows(silver_record_lineage(spark, awkward)) == sorted(
        expected
    )
