"""Tests for landing-file jobs against a pure Python reference. All file contents are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import md5

import pytest

from tests.support import plain_landing as plain
from tests.support.outages import outage_at
from tests.support.tables import (
    assert_same_rows,
    make_landing_file,
    make_df,
    read_rows,
    collect_sorted_rows,
    create_isolated_session,
    encode_utf16,
)
from touchline.layers import bronze, silver
from touchline.quality import profiles
from touchline.session import SMALL_INPUT_BYTES
from touchline.sources import schemas
from touchline.sources.landing import CSV_FEEDS, FEEDS


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(source):
    return read_rows(source, "landing_files")


def test_manifest_records_load_status_per_file(spark, source, files):
    def get_status_and_count(file):
        if file["feed"] not in FEEDS:
            return "unknown_feed", 0
        if plain.text_of(file["content"]) is None:
            return "undecodable", 0
        record_count = len(plain.read_record_lines(file))
        return "loaded" if record_count else "empty", record_count

    expected = [
        (
            file["file_path"],
            file["feed"],
            plain.detect_encoding(file["content"]),
            *get_status_and_count(file),
        )
        for file in files
    ]
    assert_same_rows(
        collect_sorted_rows(bronze.bronze_load_all_feeds(spark, source)), expected
    )


def test_matches_csv_load_preserves_raw_values(spark, source, files):
    expected = [
        (path, line_number, *map((values or {}).get, schemas.MATCH_FIELDS))
        + ((False, None) if values else (True, line))
        for path, line_number, line, values in plain.parse_csv_records(files, "matches")
    ]
    assert_same_rows(
        collect_sorted_rows(bronze.bronze_load_matches_csv(spark, source)), expected
    )


def test_players_json_load_extracts_fields_as_strings(spark, source, files):
    field_paths = [
        f"player.{key}" for key in ("id", "name", "birth.date", "height", "weight")
    ]
    expected = [
        (
            path,
            line_number,
            line,
            *(plain.get_nested_text(document, field) for field in field_paths),
            document is None,
        )
        for path, line_number, line, document in plain.parse_json_records(
            files, "players"
        )
    ]
    assert_same_rows(
        collect_sorted_rows(bronze.bronze_load_players_json(spark, source)), expected
    )


def test_events_json_load_explodes_events_array(spark, source, files):
    def extract_fields(element):
        text_fields = ("team.id", "player.id", "assist.id", "type", "detail")
        times = plain.get_nested_value(element, "time.elapsed"), plain.get_nested_value(
            element, "time.extra"
        )
        return (
            plain.get_nested_text(element, "id"),
            *times,
            *(plain.get_nested_text(element, field) for field in text_fields),
        )

    expected = [
        (
            path,
            line_number,
            position,
            plain.get_nested_text(document, "match_id"),
            *extract_fields(item),
            document is None,
        )
        for path, line_number, _, document in plain.parse_json_records(files, "events")
        for position, item in list(
            enumerate(plain.get_nested_value(document, "events") or [], 1)
        )
        or [(0, None)]
    ]
    assert_same_rows(
        collect_sorted_rows(bronze.bronze_load_events_json(spark, source)), expected
    )


@pytest.mark.parametrize(
    ("job", "feed", "fields", "key_length"),
    [
        (silver.silver_build_teams, "stadiums", schemas.TEAM_FIELDS, 1),
        (silver.silver_build_stadiums, "stadiums", schemas.STADIUM_FIELDS, 1),
        (silver.silver_build_tournaments, "tournaments", schemas.TOURNAMENT_FIELDS, 2),
    ],
)
def test_silver_table_keeps_latest_record_per_key(
    spark, source, files, job, feed, fields, key_length
):
    silver_df = job(spark, source)
    expected = [
        {**row, "is_national": row.get("country_name") == "Brazil"}
        for row in plain.build_silver_rows(
            files, feed, fields, list(fields)[:key_length]
        )
    ]
    assert_same_rows(
        collect_sorted_rows(silver_df),
        [tuple(row[c] for c in silver_df.columns) for row in expected],
    )


def test_encoding_audit_links_duplicate_content_to_earliest_file(spark, source, files):
    first_paths, expected = {}, []
    for file in sorted(
        files, key=lambda file: (file["delivered_at"], file["file_path"])
    ):
        path = file["file_path"]
        content = file["content"]
        text = plain.text_of(file["content"])
        encoding = (
            "UTF-8-BOM"
            if content[:3] == b"\xef\xbb\xbf"
            else plain.detect_encoding(content)
        )
        length_and_hash = (
            (None, None)
            if text is None
            else (len(text), md5(text.encode()).hexdigest())
        )
        first_path = (
            first_paths.setdefault((file["feed"], text), path) if text else path
        )
        duplicate_of = None if first_path == path else first_path
        expected.append(
            (
                path,
                encoding,
                text is not None,
                len(content),
                *length_and_hash,
                duplicate_of,
            )
        )
    assert_same_rows(
        collect_sorted_rows(profiles.landing_encoding_audit(spark, source)), expected
    )


def test_schema_drift_is_reported_per_header_column(spark, source, files):
    expected = []
    for feed in CSV_FEEDS:
        files_with_header = [
            file
            for file in plain.get_files_in_arrival_order(files, feed)
            if plain.read_lines(file)
        ]
        occurrences_by_column = defaultdict(list)
        for file in files_with_header:
            header = plain.read_lines(file)[0][1].replace('"', "").lower()
            column_names = [name.strip(" ") for name in header.split(",")]
            for name in set(column_names) - {""}:
                occurrences_by_column[name].append(
                    (file["delivered_at"], column_names.index(name))
                )
        for name, occurrences in occurrences_by_column.items():
            timestamps, positions = zip(*occurrences)
            file_counts = len(timestamps), len(files_with_header) - len(timestamps)
            expected.append(
                (
                    feed,
                    name,
                    *file_counts,
                    min(timestamps),
                    max(timestamps),
                    len(set(positions)),
                )
            )
    assert_same_rows(
        collect_sorted_rows(profiles.landing_schema_drift(spark, source)), expected
    )


@pytest.mark.parametrize(
    "job", [bronze.bronze_load_matches_csv, bronze.bronze_load_events_json]
)
def test_repartitioning_large_file_lines_preserves_records(spark, awkward, job):
    low_threshold_session = create_isolated_session(spark, {SMALL_INPUT_BYTES: 3_000})
    assert collect_sorted_rows(
        job(low_threshold_session, awkward)
    ) == collect_sorted_rows(job(spark, awkward))


MATCH_FILE = make_landing_file(
    "m/1.csv", "matches", "MATCH_ID,attendance\n1,500\n2,\n", on=5
)
PLAYER_FILE = make_landing_file(
    "p/1.json", "players", encode_utf16('{"player": {"id": 7}}\n{"pla'), on=5
)


def load(warehouse, *files):
    landing_df = make_df(warehouse.spark, "landing_files", files)
    bronze.load_files(warehouse, landing_df, ["matches", "players"])


def test_bronze_tables_preserve_added_columns_corrupt_records_and_lineage(warehouse):
    load(warehouse, MATCH_FILE, PLAYER_FILE)
    select_exprs = (
        "match_id",
        "added_columns.attendance",
        "source_file",
        "ingestion_date IS NOT NULL",
    )
    assert collect_sorted_rows(warehouse.read("bronze_matches"), *select_exprs) == [
        ("1", "500", "m/1.csv", True),
        ("2", None, "m/1.csv", True),
    ]
    assert collect_sorted_rows(
        warehouse.read("bronze_players").where("is_corrupt"), "payload"
    ) == [('{"pla',)]


def test_load_is_idempotent_and_ingests_backdated_files(warehouse):
    load(warehouse, MATCH_FILE)
    load(warehouse, MATCH_FILE)
    assert warehouse.table("bronze_matches").version() == 1
    load(
        warehouse,
        MATCH_FILE,
        make_landing_file("m/0.csv", "matches", "match_id\n3", on=1),
    )
    assert collect_sorted_rows(warehouse.read("bronze_matches"), "match_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]


@pytest.mark.parametrize(
    "earlier", [[], [make_landing_file("m/0.csv", "matches", "match_id\n3", on=9)]]
)
@pytest.mark.parametrize("stopped_at", ["bronze_players", bronze.MANIFEST_TABLE])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, stopped_at, earlier
):
    if earlier:
        load(warehouse, *earlier)
    with outage_at(stopped_at):
        load(warehouse, *earlier, MATCH_FILE, PLAYER_FILE)
    load(warehouse, *earlier, MATCH_FILE, PLAYER_FILE)
    assert warehouse.read("bronze_matches").count() == 2 + len(earlier)
    assert warehouse.read("bronze_players").count() == 2
    manifest = collect_sorted_rows(
        warehouse.read(bronze.MANIFEST_TABLE), "file_path", "record_count"
    )
    assert manifest[len(earlier) :] == [("m/1.csv", 2), ("p/1.json", 2)]


def test_events_load_preserves_raw_lines_and_flags_non_scalar_string_fields(
    spark, warehouse
):
    valid_lines = [
        '{"match_id":1,"events":[{"id":2,"xg":0.31}]}',
        '{"match_id":"[1]","events":[null,{"id":2,"comments":"{\\"a\\":1}"}]}',
    ]
    corrupt_lines = [
        '{"match_id":{"a":1},"events":[{"id":[1,2]}]}',
        '{"match_id":[]}',
        '{"match_id":1,"events":[{"id":1},{"team":{"name":{}}}]}',
    ]
    files = [
        make_landing_file(
            "events.json", "events", "\n".join(valid_lines + corrupt_lines)
        )
    ]
    bronze.load_files(warehouse, make_df(spark, "landing_files", files), ["events"])
    actual = collect_sorted_rows(
        warehouse.read("bronze_events"), "raw_line", "is_corrupt", "match_id IS NULL"
    )
    assert actual == sorted(
        (line, *[line in corrupt_lines] * 2) for line in valid_lines + corrupt_lines
    )
