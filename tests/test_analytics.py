"""Tests for reports with no SQL equivalent: Elo ratings, sketches, entity resolution and exports."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from math import ceil, floor
from unicodedata import normalize

import pytest

from tests.support.outages import outage_at
from tests.support.tables import (
    assert_same_rows,
    query_duckdb,
    event,
    make_df,
    make_match,
    read_rows,
    collect_sorted_rows,
    create_isolated_session,
    write_source,
)
from touchline.analytics import exports, identity, ratings, regulations, sketches
from touchline.gold.jobs import dim_players
from touchline.sources.inputs import read_silver


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def reference_elo(source):
    matches = query_duckdb(
        source,
        """SELECT tournament_id, home_team_id, away_team_id, sign(home_team_goals - away_team_goals)
           FROM silver_matches
           WHERE is_finished AND home_team_id <> away_team_id
             AND COLUMNS('tournament_id|match_date|team_goals') IS NOT NULL
           ORDER BY match_date, match_id""",
    )
    rating_history = defaultdict(lambda: [1500.0])
    for tournament_id, home_id, away_id, result in matches.fetchall():
        home = rating_history[tournament_id, home_id]
        away = rating_history[tournament_id, away_id]
        delta = 20 * ((result + 1) / 2 - 1 / (1 + 10 ** ((away[-1] - home[-1]) / 400)))
        home.append(home[-1] + delta)
        away.append(away[-1] - delta)
    return [
        (*team_key, len(values) - 1, values[-1], max(values))
        for team_key, values in rating_history.items()
    ]


def test_elo_matches_sequential_reference(spark, source):
    assert_same_rows(
        collect_sorted_rows(ratings.team_elo_ratings(spark, source)),
        reference_elo(source),
    )


def test_elo_is_unchanged_when_tournament_spans_arrow_batches(spark, awkward):
    small_batch_session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    )
    assert_same_rows(
        collect_sorted_rows(ratings.team_elo_ratings(small_batch_session, awkward)),
        reference_elo(awkward),
    )


def test_distinct_player_counts_are_exact_for_small_groups(spark, source):
    exact = query_duckdb(
        source,
        """SELECT ['team', 'season', 'total'][grouping(team_id, match_season_year)],
                  team_id, match_season_year, count(*), count(DISTINCT player_id)
           FROM silver_events LEFT JOIN silver_matches ON match_id = match_src_id
           WHERE player_id <> '0'
           GROUP BY GROUPING SETS (team_id, match_season_year, ()) HAVING count(*) > 0""",
    )
    assert_same_rows(
        collect_sorted_rows(sketches.approx_distinct_players(spark, source)),
        exact.fetchall(),
    )


def test_sketches_merge_across_incremental_loads(spark, warehouse):
    table = warehouse.table("player_sketches")
    matches_df = make_df(spark, "silver_matches", [make_match(1)])
    for start_id in (1, 100_001):
        events_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "1L AS match_src_id", "id % 3 AS team_id", "string(id) AS player_id"
        )
        table.append(sketches.player_sketches(events_df, matches_df))
    total = (
        sketches.estimate_distinct_players(table.read())
        .where("grain = 'total'")
        .first()
    )
    assert total["row_count"] == 400_000
    assert total["approx_players"] == pytest.approx(300_000, rel=0.03)


def test_hot_keys_are_detected_and_counted_within_tolerance(spark, source):
    exact = query_duckdb(
        source,
        """SELECT name, value, count(*), (SELECT count(*) FROM silver_events)
           FROM (UNPIVOT (SELECT team_id::VARCHAR AS team_id, player_id,
                                 match_src_id::VARCHAR AS match_src_id FROM silver_events)
                 ON COLUMNS(*))
           GROUP BY ALL""",
    )
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_hot_keys(spark, source))
    }
    for column, value, row_count, total in exact.fetchall():
        if (column, value) in hot_keys:
            assert row_count >= 0.002 * total
            assert hot_keys.pop((column, value)) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.003 * total
    assert not hot_keys


def test_hot_key_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 300 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS id"
    )
    hot_keys = collect_sorted_rows(sketches.find_heavy_hitters(df, ["id"]))
    assert hot_keys == [("id", "-1", pytest.approx(2_000, abs=600), 600_000)]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, source):
    exact = query_duckdb(
        source,
        """SELECT match_season_year, list(epoch(e.ingestion_date - match_date) / 3600)
           FROM (SELECT DISTINCT * FROM silver_events) e
           JOIN silver_matches ON match_id = match_src_id
           WHERE e.ingestion_date IS NOT NULL AND match_date IS NOT NULL GROUP BY ALL""",
    )
    lags_by_season = {season: sorted(hours) for season, hours in exact.fetchall()}
    for season, count, *estimates, max_lag in collect_sorted_rows(
        sketches.approx_ingestion_lag(spark, source)
    ):
        hours = lags_by_season.pop(season)
        assert (count, max_lag) == (len(hours), pytest.approx(hours[-1]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = hours[max(floor((quantile - 0.005) * count) - 1, 0)]
            upper_bound = hours[min(ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
    assert not lags_by_season


def make_registered_player(player_id, first_name, last_name, birth_year):
    """Build a ``silver_players`` row for a fictional player."""
    return {
        "player_id": player_id,
        "player_firstname": first_name,
        "player_lastname": last_name,
        "player_birth_date": birth_year and date(birth_year, 1, 1),
        "player_nationality": "Brazil",
        "player_height_cm": 180,
    }


def test_merges_duplicate_players_but_not_twins_or_namesakes(spark):
    players = [
        make_registered_player("10", "João", "Conceição", 1990),
        make_registered_player("9", "JOAO", "Conceicao", 1990),
        make_registered_player("11", "Joao", "Conceição", None),
        make_registered_player("20", "Rafael", "Lima", 1995),
        make_registered_player("21", "Renato", "Lima", 1995),
        make_registered_player("30", "Caio", "Melo", 1980),
        make_registered_player("31", "Caio", "Melo", 2001),
        make_registered_player("40", "Davi", "Rocha", 1999),
        make_registered_player("50", "Enzo", "Prado", 1998),
        make_registered_player("60", None, None, None),
        make_registered_player("70", "Łukasz", "Nguyễn", 1991),
        make_registered_player("71", "Lukasz", "Nguyen", 1991),
        make_registered_player("80", "Jose", "Silva", 1992) | {"player_height_cm": 165},
        make_registered_player("81", "José", "Silva", 1992) | {"player_height_cm": 166},
        make_registered_player("82", "Jose", "Silva", 1992)
        | {"player_nationality": "Portugal", "player_height_cm": 198},
        make_registered_player("90", "Ivo", "Reis", 1993) | {"player_height_cm": 160},
        make_registered_player("91", "Ivo", "Reis", 1993),
    ]
    events = [
        event(1, player_id="0010 "),
        event(2, 1, player_id="40", player_name="Davi Rocha"),
        event(3, 2, player_id="4", player_name="D. Rocha"),
        event(4, 3, player_id="41", player_name="D. Rocha", team_id=2),
        event(5, 1, player_id="50", player_name="Enzo Prado"),
        event(6, 1, player_id="51", player_name="E. Prado"),
        event(7, player_id="0"),
        event(8, player_id="coach-1"),
    ]
    resolved_df = identity.resolve_player_identities(
        make_df(spark, "silver_players", players),
        make_df(spark, "silver_events", events),
    )
    unmerged_ids = ["20", "21", "30", "31", "41", "50", "51", "60", "82", "90", "91"]
    assert dict(collect_sorted_rows(resolved_df, "player_id", "person_id")) == {
        **dict.fromkeys(["9", "10", "11", "0010 "], "9"),
        **dict.fromkeys(["40", "4"], "40"),
        **dict.fromkeys(["70", "71"], "70"),
        **dict.fromkeys(["80", "81"], "80"),
        **{player_id: player_id for player_id in unmerged_ids},
    }


def test_resolves_injected_duplicates_without_false_merges(spark, sample, tmp_path):
    def to_ascii_upper(name):
        return normalize("NFD", name).encode("ascii", "ignore").decode().upper()

    players = read_rows(sample, "silver_players")
    name_columns = ("player_firstname", "player_lastname")
    required_columns = ("player_id", "player_birth_date", *name_columns)
    complete_players = [row for row in players if all(map(row.get, required_columns))]
    duplicates = [
        {
            **row,
            "player_id": "999999" + row["player_id"],
            **{c: to_ascii_upper(row[c]) for c in name_columns},
        }
        for row in complete_players[::10]
    ]
    source = write_source(tmp_path, silver_players=players + duplicates)
    resolved_df = identity.player_duplicate_resolution(spark, source)
    person_by_player = dict(collect_sorted_rows(resolved_df, "player_id", "person_id"))
    assert all(
        person_by_player[row["player_id"]] == person_by_player[row["player_id"][6:]]
        for row in duplicates
    )
    person_birth_dates = {
        (person_by_player[row["player_id"]], row["player_birth_date"])
        for row in complete_players
    }
    assert len(person_birth_dates) == len(dict(person_birth_dates))


def test_every_registered_id_maps_to_exactly_one_person(spark, source):
    id_pairs = collect_sorted_rows(
        identity.player_duplicate_resolution(spark, source), "player_id", "person_id"
    )
    person_by_player = dict(id_pairs)
    registered_ids = query_duckdb(
        source, "SELECT player_id FROM silver_players WHERE player_id IS NOT NULL"
    )
    assert len(person_by_player) == len(id_pairs)
    assert all(
        player_id in person_by_player for (player_id,) in registered_ids.fetchall()
    )
    assert all(
        person_by_player[person_id] == person_id
        for person_id in person_by_player.values()
    )


def test_standings_break_ties_by_head_to_head_then_cards(spark):
    matchups = [(1, 2), (2, 8), (9, 1), (3, 8), (9, 3), (4, 8), (9, 4)]
    matches = [
        make_match(match_id, home, away)
        for match_id, (home, away) in enumerate(matchups, 1)
    ]
    cards = [(1, 1, "Red"), (1, 2, "Red"), (4, 3, "Yellow"), (4, 3, "Yellow")]
    events = [
        event(
            event_id,
            match_id,
            team_id=team_id,
            event_type="Card",
            event_detail=f"{colour} Card",
        )
        for event_id, (match_id, team_id, colour) in enumerate(cards)
    ]
    standings_df = regulations.build_standings_with_tie_breaks(
        make_df(spark, "silver_matches", matches),
        make_df(spark, "silver_events", events),
    )
    positions = collect_sorted_rows(standings_df, "championship_position", "team_id")
    assert positions == list(enumerate([9, 1, 4, 3, 2, 8], 1))


def test_sample_contains_exactly_the_rows_related_to_sampled_matches(
    spark, warehouse, awkward
):
    sampled_matches = collect_sorted_rows(
        exports.ci_match_sample(spark, awkward, warehouse.path), "match_id"
    )
    sample_ctes = f"""WITH m AS (FROM silver_matches WHERE match_id IN {[row[0] for row in sampled_matches]}),
                     e AS (FROM silver_events WHERE match_src_id IN (SELECT match_id FROM m))"""
    conditions = {
        "silver_matches": "match_id IN (SELECT match_id FROM m)",
        "silver_events": "event_sk IN (SELECT event_sk FROM e)",
        "silver_teams": """team_id IN (SELECT unnest([home_team_id, away_team_id]) FROM m
                                       UNION SELECT team_id FROM e)""",
        "silver_stadiums": "stadium_id IN (SELECT venue_id FROM m)",
        "silver_tournaments": """concat(tournament_id, '/', season_year)
            IN (SELECT concat(tournament_id, '/', match_season_year) FROM m)""",
        "silver_players": "player_id IN (SELECT unnest([player_id, assist_player_id]) FROM e)",
    }
    for name, df in read_silver(spark, f"{warehouse.path}/sample").items():
        expected = query_duckdb(
            awkward, f"{sample_ctes} FROM {name} WHERE {conditions[name]}"
        )
        assert df.columns == expected.columns
        copied_df = (
            df.where("source_file <> 'inferred'") if name == "silver_players" else df
        )
        assert_same_rows(collect_sorted_rows(copied_df), expected.fetchall())


def test_players_that_resolve_in_the_full_tables_resolve_in_the_sample(
    spark, warehouse, sample
):
    sampled_matches_df = exports.ci_match_sample(spark, sample, warehouse.path)
    events_df = warehouse.read("sample/silver_events")
    referenced_ids = set(
        collect_sorted_rows(events_df, "stack(2, player_id, assist_player_id)")
    )
    resolved_in_full, resolved_in_sample = (
        referenced_ids
        & set(collect_sorted_rows(dim_players(spark, source), "player_src_id"))
        for source in (sample, f"{warehouse.path}/sample")
    )
    assert (
        resolved_in_sample == resolved_in_full
        and not sampled_matches_df.where("carried_placeholders > 0").isEmpty()
    )


def test_dashboard_export_is_atomic_with_consistent_join_keys(
    spark, warehouse, awkward
):
    with outage_at("candidate/dashboard/highlights"):
        exports.dashboard_extract(spark, awkward, warehouse.path)
    assert warehouse.table_names("dashboard/") == []
    exports.dashboard_extract(spark, awkward, warehouse.path)
    standings_keys, highlight_keys, champion_keys, scorer_keys = (
        set(collect_sorted_rows(warehouse.read(f"dashboard/{name}"), "tournament_sk"))
        for name in ("league_tables", "highlights", "champions", "top_scorers")
    )
    assert set() < scorer_keys <= champion_keys <= highlight_keys <= standings_keys
