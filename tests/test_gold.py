"""Tests for gold-layer business rules, using datasets small enough to verify by hand."""

from __future__ import annotations

from hashlib import md5

import pytest

from tests.support.outages import outage_at
from tests.support.tables import (
    day,
    event,
    make_df,
    make_match,
    get_physical_plan,
    collect_sorted_rows,
    write_source,
)
from touchline.errors import KeyConstraintError, DataQualityError, SchemaMismatchError
from touchline.gold import dimensions, facts, jobs, maintenance
from touchline.gold.standings import (
    compute_recent_form,
    standings,
    explode_team_results,
    wide_league_table,
)
from touchline.gold.star import GOLD_TIMESTAMP_COLUMN
from touchline.sources.inputs import read_table


def key(value):
    return md5(str(value).encode()).hexdigest()


def league_table(spark, *matches):
    return wide_league_table(
        facts.match_fact(make_df(spark, "silver_matches", matches)),
        dimensions.team_dimension(make_df(spark, "silver_teams", [])),
        dimensions.tournament_dimension(make_df(spark, "silver_tournaments", [])),
    )


def test_ties_are_broken_by_wins_then_goal_difference_then_goals(spark):
    scores_by_team = {
        1: [(0, 0)] * 3,
        2: [(1, 0)],
        3: [(1, 0)],
        4: [(2, 1)],
        5: [(2, 0)],
    }
    results = [
        (team, score) for team, scores in scores_by_team.items() for score in scores
    ]
    matches = [
        make_match(n, team, 100 + n, score) for n, (team, score) in enumerate(results)
    ]
    standings_df = standings(make_df(spark, "silver_matches", matches)).where(
        "total_points = 3"
    )
    positions = dict(
        collect_sorted_rows(standings_df, "team_id", "championship_position")
    )
    assert positions == {5: 1, 4: 2, 2: 3, 3: 3, 1: 5}


def test_unplayed_match_counts_as_loss_for_both_teams(spark):
    league_df = league_table(
        spark, make_match(1, score=(None, None), is_finished=False)
    )
    columns = "matches_played", "losses", "total_points", "goal_difference", "ultimos_5"
    assert collect_sorted_rows(league_df, *columns) == [(1, 1, 0, None, "D")] * 2


def test_finished_only_excludes_unplayed_matches(spark, tmp_path):
    matches = [make_match(1), make_match(2, score=(None, None), is_finished=False)]
    source = write_source(tmp_path, silver_matches=matches)
    league_df = jobs.league_table(spark, source, finished_only=True)
    assert collect_sorted_rows(league_df, "matches_played", "ultimos_5") == [
        (1, "D"),
        (1, "V"),
    ]


def test_recent_form_lists_last_five_results_oldest_first(spark):
    undated_match = make_match(9, score=(0, 0), match_date=None)
    scores = [(0, 1), (1, 0), (1, 1), (0, 1)]
    dated_matches = [
        make_match(match_id, score=score) for match_id, score in enumerate(scores, 1)
    ]
    same_day_matches = [
        make_match(6, score=(1, 1), match_date=day(5)),
        make_match(5, score=(1, 0)),
    ]
    league_df = league_table(spark, undated_match, *dated_matches, *same_day_matches)
    assert dict(collect_sorted_rows(league_df, "team_fk", "ultimos_5")) == {
        key(1): "VEDVE",
        key(2): "DEVDE",
    }


def test_recent_form_applies_window_limit_before_shuffle(spark):
    matches_df = facts.match_fact(
        make_df(spark, "silver_matches", [make_match(1), make_match(2)])
    )
    team_columns = ("home_team_sk", "away_team_sk")
    form_df = compute_recent_form(
        explode_team_results(
            matches_df, "match_date", "match_src_id", teams=team_columns
        )
    )
    assert "row_number(), 5, Partial" in get_physical_plan(form_df)


def test_null_team_or_season_yields_row_with_null_form(spark):
    league_df = league_table(
        spark, make_match(1, away=None), make_match(2, 3, 4, match_season_year=None)
    )
    assert dict(collect_sorted_rows(league_df, "team_fk", "ultimos_5")) == {
        key(1): "V",
        **dict.fromkeys([None, key(3), key(4)]),
    }


def test_league_table_fails_on_conflicting_team_rows(spark, warehouse, tmp_path):
    teams = [{"team_id": 1, "team_name": "Alfa"}, {"team_id": 1, "team_name": "Beta"}]
    source = write_source(tmp_path, silver_teams=teams, silver_matches=[make_match(1)])
    with pytest.raises(KeyConstraintError, match="dim_teams"):
        jobs.league_table(spark, source, warehouse.path)
    assert not warehouse.table("league_table").exists()


def test_dimension_preserves_extra_columns_and_recomputes_surrogate_key(spark):
    teams_df = spark.sql("SELECT 'stale' AS team_sk, 1 AS team_id, 'blue' AS kit")
    assert collect_sorted_rows(dimensions.team_dimension(teams_df.union(teams_df))) == [
        (key(1), 1, "blue")
    ]


def test_dimension_adds_load_timestamp_and_reports_null_key(spark, warehouse, tmp_path):
    jobs.dim_teams(
        spark, write_source(tmp_path, silver_teams=[{"team_id": None}]), warehouse.path
    )
    assert collect_sorted_rows(
        warehouse.read("dim_teams"), "team_sk", f"{GOLD_TIMESTAMP_COLUMN} IS NULL"
    ) == [(None, False)]
    assert collect_sorted_rows(
        warehouse.read("test_results/dim_teams"), "test_name", "status"
    ) == [
        ("not_null", "error"),
        ("unique", "pass"),
    ]


def test_only_unregistered_numeric_player_ids_get_placeholders(spark):
    registered_players = [
        {
            "player_id": "7",
            "player_name": "Old",
            "player_age": 20,
            "ingestion_date": day(1),
        },
        {"player_id": "7", "player_name": "New", "ingestion_date": day(2)},
        {"player_id": None, "player_name": "Nobody"},
    ]
    events = [
        event(1, player_name="Ignored", assist_player_id="8"),
        event(2, player_id="007", player_name="A"),
        event(3, player_id="007", player_name="B"),
        event(4, player_id="coach-1"),
    ]
    dimension_df = dimensions.player_dimension(
        make_df(spark, "silver_players", registered_players),
        make_df(spark, "silver_events", events),
    )
    columns = "player_src_id", "player_name", "player_age", "player_place", "is_injured"
    assert collect_sorted_rows(dimension_df, *columns) == [
        ("007", "B", None, "Desconhecido", False),
        ("7", "New", None, None, None),
    ]


def test_assist_players_get_placeholders_when_enabled(spark):
    events_df = make_df(
        spark, "silver_events", [event(1, assist_player_id="8", assist_player_name="B")]
    )
    dimension_df = dimensions.player_dimension(
        make_df(spark, "silver_players", []), events_df, True
    )
    assert collect_sorted_rows(dimension_df, "player_src_id", "player_name") == [
        ("7", None),
        ("8", "B"),
    ]


def test_match_fact_with_duplicate_key_is_not_published(spark, warehouse, tmp_path):
    source = write_source(tmp_path, silver_matches=[make_match(1), make_match(1)])
    with pytest.raises(DataQualityError, match="match_sk fails unique"):
        jobs.fact_matches(spark, source, warehouse.path)
    assert warehouse.table_names() == ["test_results/fact_matches"]


def test_match_merge_timestamps_only_upserted_rows_and_reports_rejects(
    spark, warehouse, tmp_path
):
    updates = [
        make_match(2, match_season_year=2024, ingestion_date=day(0)),
        make_match(None),
    ]
    source = write_source(
        tmp_path, silver_matches=[make_match(1), make_match(2)], match_updates=updates
    )
    merged_df = jobs.fact_matches_merge(spark, source, warehouse.path)
    assert collect_sorted_rows(merged_df, "match_src_id", "match_season_year") == [
        (1, 2023),
        (2, 2024),
    ]
    table = warehouse.table("fact_matches")
    before, after = (
        dict(
            collect_sorted_rows(
                table.read(version), "match_src_id", GOLD_TIMESTAMP_COLUMN
            )
        )
        for version in (1, 2)
    )
    assert after[1] == before[1] and after[2] > before[2]
    assert warehouse.read("rejected/fact_matches").count() == 1


@pytest.fixture
def moved_match(tmp_path):
    """Write a source where match 1 changes season and match 2 arrives after its event."""
    later_ingestion = {"ingestion_date": day(2)}
    return write_source(
        tmp_path,
        silver_matches=[make_match(1)],
        match_updates=[make_match(1, match_season_year=2024), make_match(2)],
        silver_events=[event(1), event(2), event(3, match_id=2)],
        event_updates=[
            event(2, **later_ingestion),
            event(4),
            event(None, **later_ingestion),
        ],
    )


def test_incremental_load_refreshes_match_context_only_for_upserted_rows(
    spark, warehouse, moved_match
):
    for _ in range(2):
        loaded_df = jobs.fact_events_incremental(spark, moved_match, warehouse.path)
        seasons = collect_sorted_rows(loaded_df, "event_src_id", "match_season_year")
        assert seasons == [(1, 2023), (2, 2024), (3, None)]
    timestamps = dict(
        collect_sorted_rows(
            warehouse.read("fact_events"), "event_src_id", GOLD_TIMESTAMP_COLUMN
        )
    )
    assert timestamps[1] == timestamps[3] < timestamps[2]
    assert warehouse.read("rejected/fact_events").count() == 1


def test_incremental_load_fails_on_schema_mismatch(spark, warehouse, moved_match):
    jobs.fact_events(spark, moved_match, warehouse.path)
    table = warehouse.table("fact_events")
    table.replace(table.read().drop("comments"))
    with pytest.raises(SchemaMismatchError, match="comments"):
        jobs.fact_events_incremental(spark, moved_match, warehouse.path)
    assert table.version() == 2


def test_repair_updates_only_match_context_and_is_idempotent(
    spark, warehouse, moved_match
):
    jobs.fact_events(spark, moved_match, warehouse.path)
    with outage_at("fact_events"):
        jobs.fact_events_context_repair(spark, moved_match, warehouse.path)
    repairs_df = jobs.fact_events_context_repair(spark, moved_match, warehouse.path)
    reasons = dict(collect_sorted_rows(repairs_df, "event_src_id", "reason"))
    assert reasons == {1: "match_changed", 2: "match_changed", 3: "match_arrived"}
    before_df, after_df = (
        warehouse.table("fact_events").read(version) for version in (1, 2)
    )
    assert collect_sorted_rows(after_df, "event_src_id", "match_season_year") == [
        (1, 2024),
        (2, 2024),
        (3, 2023),
    ]
    non_context_columns = [
        column
        for column in before_df.columns
        if column not in facts.MATCH_CONTEXT_COLUMNS
    ]
    assert collect_sorted_rows(after_df, *non_context_columns) == collect_sorted_rows(
        before_df, *non_context_columns
    )
    assert jobs.fact_events_context_repair(spark, moved_match, warehouse.path).isEmpty()


def test_incremental_standings_refresh_matches_full_rebuild(spark, warehouse, awkward):
    maintenance.league_table_incremental_refresh(spark, awkward, warehouse.path)
    rebuilt_df = standings(warehouse.read("standings/scores"))
    assert collect_sorted_rows(
        warehouse.read("standings/table")
    ) == collect_sorted_rows(rebuilt_df)


def test_clustered_rewrite_preserves_rows_and_reports_file_stats(
    spark, warehouse, awkward
):
    maintenance.matches_clustered_rewrite(spark, awkward, warehouse.path)
    original_rows = collect_sorted_rows(read_table(spark, awkward, "silver_matches"))
    assert collect_sorted_rows(warehouse.read("silver_matches")) == original_rows
    file_stats_df = warehouse.read("file_ranges/silver_matches")
    assert collect_sorted_rows(file_stats_df, "sum(row_count)") == [
        (len(original_rows),)
    ]
