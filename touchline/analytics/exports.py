"""Downstream exports: a denormalized event table, dashboard tables and a CI sample."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.champions import champions, build_valid_standings
from touchline.analytics.events import distinct_events
from touchline.analytics.players import rank_top_scorers
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import EDITION_KEY, IS_COMPLETE, SIDE_SQL
from touchline.functions.keys import surrogate_key
from touchline.gold.dimensions import (
    select_unique_attributes,
    player_dimension,
    get_player_names,
    get_team_names,
)
from touchline.gold.standings import wide_league_table_from_sources
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import OrderedGroups, RunningSum
from touchline.session import run_concurrently
from touchline.sources.inputs import read_silver, read_tables
from touchline.sources.schemas import PLAYER_ATTRIBUTES
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

SAMPLE_ONE_IN = 10

_EDITION_JOIN_KEYS = {
    "tournament_id": "tournament_id",
    "match_season_year": "season_year",
}


def denormalize_events(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich each event with names from all dimensions. No join drops or duplicates events.

    Each join may shuffle the events, so the one that adds the most text comes last.
    """
    events = silver["silver_events"]
    player_names = materialize(get_player_names(silver["silver_players"], events))
    event_columns = ("match_minute_abs", "event_type", "event_detail")
    assisted, unassisted = (
        distinct_events(
            events.where(condition),
            "team_id",
            "player_id",
            "assist_player_id",
            *event_columns,
        )
        for condition in ("assist_player_id IS NOT NULL", "assist_player_id IS NULL")
    )
    assisted = lookup_join(
        assisted,
        player_names.toDF("assist_player_id", "assist_name"),
        "assist_player_id",
    )
    wide = lookup_join(union_all([assisted, unassisted]), player_names, "player_id")
    wide = lookup_join(
        wide, _enrich_match_teams(silver), ["match_id", "team_id"], match_nulls=True
    )
    return wide.selectExpr(
        "event_sk",
        "match_id AS match_src_id",
        "match_date",
        "match_season_year",
        "tournament_name",
        "stadium_name",
        "side",
        "team_name",
        "opponent_name",
        "player_name",
        "assist_name",
        *event_columns,
    )


def _enrich_match_teams(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Add match and team details to each (match, team) pair in the events, keeping unmatched pairs."""
    match_teams = (
        silver["silver_events"]
        .selectExpr("match_src_id AS match_id", "team_id")
        .distinct()
    )
    match_teams = lookup_join(
        match_teams, get_team_names(silver["silver_teams"]), "team_id"
    )
    return lookup_join(match_teams, _enrich_matches(silver), "match_id").selectExpr(
        "*",
        f"{SIDE_SQL} AS side",
        f"decode({SIDE_SQL}, 'home', away_name, 'away', home_name) AS opponent_name",
    )


def _enrich_matches(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Join tournament, stadium and team names to matches, which have far fewer rows than events."""
    team_names = get_team_names(silver["silver_teams"])
    stadium_names = select_unique_attributes(
        silver["silver_stadiums"], ["stadium_id"], "stadium_name"
    )
    matches = silver["silver_matches"].select(
        "match_id",
        "match_date",
        *EDITION_KEY,
        "venue_id",
        "home_team_id",
        "away_team_id",
    )
    matches = lookup_join(
        matches, _get_edition_names(silver["silver_tournaments"]), _EDITION_JOIN_KEYS
    )
    matches = lookup_join(matches, stadium_names, {"venue_id": "stadium_id"})
    matches = lookup_join(
        matches, team_names.toDF("home_team_id", "home_name"), "home_team_id"
    )
    return lookup_join(
        matches, team_names.toDF("away_team_id", "away_name"), "away_team_id"
    )


def _get_edition_names(tournaments: DataFrame) -> DataFrame:
    return select_unique_attributes(
        tournaments, ["tournament_id", "season_year"], "tournament_name"
    )


def _with_edition_key(df: DataFrame) -> DataFrame:
    return df.select(surrogate_key(*EDITION_KEY).alias("tournament_sk"), "*")


def build_edition_highlights(
    matches: DataFrame, tournaments: DataFrame, winners: DataFrame, scorers: DataFrame
) -> DataFrame:
    """Build one summary row per edition. Shared honours report the lowest id and the number tied."""
    margin = "abs(bigint(home_team_goals) - away_team_goals)"
    editions = (
        matches.where(all_not_null(*EDITION_KEY))
        .groupBy(*EDITION_KEY)
        .agg(
            *named_exprs(
                match_count="count(*)",
                played_count=f"count_if({IS_COMPLETE})",
                goals=f"sum(if({IS_COMPLETE}, bigint(home_team_goals) + away_team_goals, 0))",
                widest=f"""min(struct(-{margin} AS by, match_id))
                           FILTER (WHERE {IS_COMPLETE} AND {margin} > 0)""",
            )
        )
    )
    champion_stats = winners.groupBy(*EDITION_KEY).agg(
        *named_exprs(
            champion="min(struct(team_id, team_name, total_points))",
            champion_count="count(*)",
        )
    )
    scorer_stats = (
        scorers.where("scorer_rank = 1")
        .groupBy(*EDITION_KEY)
        .agg(
            *named_exprs(
                scorer="min(struct(player_id, player_name, goals))",
                top_scorer_count="count(*)",
            )
        )
    )
    joined = editions.join(champion_stats, list(EDITION_KEY), "left").join(
        scorer_stats, list(EDITION_KEY), "left"
    )
    return lookup_join(
        joined, _get_edition_names(tournaments), _EDITION_JOIN_KEYS
    ).selectExpr(
        *EDITION_KEY,
        "tournament_name",
        "match_count",
        "played_count",
        "try_divide(goals, played_count) AS goals_per_match",
        "champion.team_id AS champion_team_id",
        "champion.team_name AS champion_name",
        "champion.total_points AS champion_points",
        "coalesce(champion_count, 0) AS champion_count",
        "scorer.player_id AS top_scorer_id",
        "scorer.player_name AS top_scorer_name",
        "scorer.goals AS top_scorer_goals",
        "coalesce(top_scorer_count, 0) AS top_scorer_count",
        "widest.match_id AS biggest_win_match_id",
        "-widest.by AS biggest_win_margin",
    )


def sample_matches_by_edition(
    matches: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Sample ``1 / one_in`` of each edition's matches, rounded up, taking the lowest hashes."""
    hashed = matches.select(
        "match_id", surrogate_key("match_id").alias("match_sk"), *EDITION_KEY
    )
    numbered = (
        OrderedGroups.of(hashed, EDITION_KEY, ["match_sk"])
        .scan(place=RunningSum("1"))
        .rows()
    )
    match_counts = matches.groupBy(*EDITION_KEY).agg(
        *named_exprs(edition_matches="count(*)")
    )
    with_counts = lookup_join(numbered, match_counts, EDITION_KEY, match_nulls=True)
    return with_counts.where(f"(place - 1) * {one_in} < edition_matches").drop("place")


def get_assist_placeholders(
    silver: Mapping[str, DataFrame], sampled_events: DataFrame
) -> DataFrame:
    """Return placeholder rows for assist players that can only be inferred from unsampled events."""
    assist_ids = sampled_events.selectExpr("assist_player_id AS player_id")
    known_ids = sampled_events.select("player_id").union(
        silver["silver_players"].select("player_id")
    )
    player_events = lookup_join(
        silver["silver_events"], assist_ids.subtract(known_ids), "player_id", "semi"
    )
    inferred_players = player_dimension(
        silver["silver_players"].where("false"), player_events
    )
    return inferred_players.selectExpr(
        "player_src_id AS player_id", *PLAYER_ATTRIBUTES, "'inferred' AS source_file"
    )


def write_sample(
    warehouse: Warehouse, silver: Mapping[str, DataFrame], sampled_matches: DataFrame
) -> DataFrame:
    """Write the sampled matches, their events and all referenced rows under ``sample/``.

    The player table includes the rows from ``get_assist_placeholders``, which are also returned.
    """

    def write_subset(
        name: str, keys: DataFrame, match_nulls: bool = False
    ) -> DataFrame:
        subset = lookup_join(
            silver[name], keys.distinct(), keys.columns, "semi", match_nulls
        )
        return warehouse.table(f"sample/{name}").replace(subset)

    matches, events = run_concurrently(
        warehouse.spark,
        [
            partial(write_subset, "silver_matches", sampled_matches.select("match_id")),
            partial(
                write_subset,
                "silver_events",
                sampled_matches.selectExpr("match_id AS match_src_id"),
            ),
        ],
    )
    team_ids = matches.selectExpr("stack(2, home_team_id, away_team_id) AS team_id")
    editions = matches.selectExpr("tournament_id", "match_season_year AS season_year")
    player_ids = events.selectExpr("stack(2, player_id, assist_player_id) AS player_id")
    placeholders = materialize(get_assist_placeholders(silver, events))
    registered = lookup_join(
        silver["silver_players"], player_ids.distinct(), "player_id", "semi"
    )
    players = union_all([registered, placeholders])
    run_concurrently(
        warehouse.spark,
        [
            partial(
                write_subset, "silver_teams", team_ids.union(events.select("team_id"))
            ),
            partial(
                write_subset,
                "silver_stadiums",
                matches.selectExpr("venue_id AS stadium_id"),
            ),
            partial(write_subset, "silver_tournaments", editions, match_nulls=True),
            partial(warehouse.table("sample/silver_players").replace, players),
        ],
    )
    return placeholders


def events_wide_export(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the denormalized event table, which reporting tools can import without joins."""
    wide = denormalize_events(read_silver(spark, source))
    return Warehouse(spark, warehouse).table("events_wide").replace(wide)


def dashboard_extract(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish league tables, champions, top scorers and highlights under ``dashboard/``.

    All four share ``tournament_sk`` and are staged before any is published. Returns the
    highlights shown on the dashboard's front page.
    """
    store = Warehouse(spark, warehouse)
    matches, teams, tournaments, events = read_tables(
        spark,
        source,
        "silver_matches",
        "silver_teams",
        "silver_tournaments",
        "silver_events",
    )
    builders = {
        "league_tables": lambda: wide_league_table_from_sources(
            matches, teams, tournaments
        ),
        "champions": lambda: _with_edition_key(
            champions(build_valid_standings(matches), teams)
        ),
        "top_scorers": lambda: _with_edition_key(rank_top_scorers(events, matches)),
    }
    table_names = (*builders, "highlights")
    staging_tables = {
        name: store.table(f"candidate/dashboard/{name}") for name in table_names
    }

    def stage_table(name: str) -> DataFrame:
        return staging_tables[name].replace(builders[name]())

    _, winners, scorers = run_concurrently(
        spark, (partial(stage_table, name) for name in builders)
    )
    highlights = build_edition_highlights(matches, tournaments, winners, scorers)
    staging_tables["highlights"].replace(_with_edition_key(highlights))
    for name, staging_table in staging_tables.items():
        store.table(f"dashboard/{name}").copy_from(staging_table)
    return store.read("dashboard/highlights")


def ci_match_sample(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of each edition for CI and return counts per match."""
    store = Warehouse(spark, warehouse)
    silver = read_silver(spark, source)
    sampled_matches = materialize(sample_matches_by_edition(silver["silver_matches"]))
    placeholders = write_sample(store, silver, sampled_matches).selectExpr(
        "player_id", "true AS is_carried"
    )
    event_players = store.read("sample/silver_events").selectExpr(
        "match_src_id AS match_id",
        "event_sk",
        "stack(2, player_id, assist_player_id) AS player_id",
    )
    players = store.read("sample/silver_players").selectExpr("player_id", "false")
    player_flags = (
        placeholders.union(players)
        .groupBy("player_id")
        .agg(*named_exprs(is_carried="max(is_carried)"))
    )
    measures = {
        "event_count": "count(DISTINCT event_sk)",
        "registered_players": "count(DISTINCT player_id) FILTER (WHERE NOT is_carried)",
        "carried_placeholders": "count(DISTINCT player_id) FILTER (WHERE is_carried)",
    }
    counts = (
        lookup_join(event_players, player_flags, "player_id")
        .groupBy("match_id")
        .agg(*named_exprs(**measures))
    )
    return sampled_matches.join(counts, "match_id", "left").fillna(0, list(measures))
