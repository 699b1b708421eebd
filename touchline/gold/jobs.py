"""Jobs that build or load one gold table and return it as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.gold import dimensions, loading
from touchline.gold.standings import wide_league_table_from_sources
from touchline.gold.star import GOLD_TIMESTAMP_COLUMN, StarSchema, with_gold_timestamp
from touchline.operators.dedup import require_unique
from touchline.operators.dimensions import build_scd1_dimension, build_scd2_dimension
from touchline.operators.joins import lookup_join
from touchline.quality.declared import get_table_rules
from touchline.session import run_concurrently
from touchline.sources.inputs import read_tables_by_name, read_table, read_tables
from touchline.sources.warehouse import Warehouse


def open_star_schema(
    spark: SparkSession, source: str, warehouse: str | None, *silver_tables: str
) -> StarSchema:
    """Open the star schema in ``warehouse`` with the named silver tables of ``source`` as input."""
    return StarSchema(
        Warehouse(spark, warehouse), read_tables_by_name(spark, source, *silver_tables)
    )


def read_updates(spark: SparkSession, source: str) -> loading.Delivery:
    """Read the match and event update tables from ``source``."""
    return loading.Delivery(
        *read_tables(spark, source, "match_updates", "event_updates")
    )


def dim_teams(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the team dimension and report null and duplicate keys."""
    return _rebuild_and_test(
        open_star_schema(spark, source, warehouse, "silver_teams"), "dim_teams"
    )


def dim_stadiums(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stadium dimension and report null and duplicate keys."""
    return _rebuild_and_test(
        open_star_schema(spark, source, warehouse, "silver_stadiums"), "dim_stadiums"
    )


def dim_tournaments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the tournament dimension, keyed by tournament and season."""
    star = open_star_schema(spark, source, warehouse, "silver_tournaments")
    return _rebuild_and_test(star, "dim_tournaments")


def dim_teams_renamed_key(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the team dimension with the id renamed to ``team_src_id`` for legacy reports."""
    teams = read_table(spark, source, "silver_teams")
    members = build_scd1_dimension(
        teams, ["team_id"], "team_sk", {"team_id": "team_src_id"}
    )
    table = Warehouse(spark, warehouse).table("dim_teams_renamed_key")
    return table.replace(with_gold_timestamp(members)).drop(GOLD_TIMESTAMP_COLUMN)


def dim_players(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the player dimension, publishing it only if both keys are non-null and unique."""
    star = open_star_schema(spark, source, warehouse, "silver_players", "silver_events")
    star.rebuild_if_valid("dim_players", ["player_sk", "player_src_id"])
    return star.read("dim_players")


def dim_players_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 player history, with a validity interval for each version."""
    players = read_table(spark, source, "silver_players")
    tracked_columns = dimensions.TRACKED_PLAYER_COLUMNS
    history = build_scd2_dimension(
        players, "player_id", "ingestion_date", tracked_columns
    )
    return Warehouse(spark, warehouse).table("dim_players_history").replace(history)


def fact_matches(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the match fact; fail on invalid keys and report null teams and unexpected seasons."""
    star = open_star_schema(spark, source, warehouse, "silver_matches")
    star.rebuild_if_valid("fact_matches", ["match_sk"])
    return star.read("fact_matches")


def fact_matches_merge(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Bring the match fact up to date with the silver matches, then upsert the match updates."""
    star = open_star_schema(spark, source, warehouse, "silver_matches")
    loading.catch_up_matches(star)
    loading.merge_matches(star, read_table(spark, source, "match_updates"))
    return star.read("fact_matches")


def fact_events(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the event fact and report null keys, null minutes and unknown matches.

    The silver matches are merged into the match fact first, and only they supply match context.
    """
    star = open_star_schema(spark, source, warehouse, "silver_matches", "silver_events")
    match_fact_existed = star.table("fact_matches").exists()
    loading.load_table(star, "fact_matches")
    matches = star.read("fact_matches")
    silver_ids = star.silver["silver_matches"].select("match_id")
    if match_fact_existed:
        matches = lookup_join(matches, silver_ids, {"match_src_id": "match_id"}, "semi")
    star.fed_by(fact_matches=matches).rebuild("fact_events")
    rules = [
        r
        for r in get_table_rules("fact_events")
        if r.test == "not_null" or r.column == "match_sk"
    ]
    star.test("fact_events", rules)
    return star.read("fact_events")


def fact_events_incremental(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the match updates, then the event updates that are newer than the high-water mark."""
    star = open_star_schema(spark, source, warehouse, "silver_matches", "silver_events")
    updates = read_updates(spark, source)
    loading.require_event_schema(star, updates)
    loading.catch_up_facts(star)
    loading.merge_matches(star, updates.matches)
    loading.load_new_events(star, updates.events)
    return star.read("fact_events")


def fact_events_context_repair(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the match updates, then repair and return events with stale match context."""
    star = open_star_schema(spark, source, warehouse, "silver_matches", "silver_events")
    loading.catch_up_facts(star)
    loading.merge_matches(star, read_table(spark, source, "match_updates"))
    return loading.repair_event_context(star, star.silver["silver_matches"])


def league_table(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    finished_only: bool = False,
) -> DataFrame:
    """Rebuild the league table for every tournament and season directly from the silver layer.

    Unplayed matches count as losses unless ``finished_only`` is set. Conflicting rows for a team
    or edition fail the job before the table is published.
    """
    matches, teams, tournaments = read_tables(
        spark, source, "silver_matches", "silver_teams", "silver_tournaments"
    )
    if finished_only:
        matches = matches.where("is_finished")
    team_dim = dimensions.team_dimension(teams)
    tournament_dim = dimensions.tournament_dimension(tournaments)
    *_, standings = run_concurrently(
        spark,
        [
            lambda: require_unique(team_dim, "team_sk", "dim_teams", allow_null=True),
            lambda: require_unique(tournament_dim, "tournament_sk", "dim_tournaments"),
            lambda: wide_league_table_from_sources(matches, teams, tournaments),
        ],
    )
    return Warehouse(spark, warehouse).table("league_table").replace(standings)


def _rebuild_and_test(star: StarSchema, table_name: str) -> DataFrame:
    star.rebuild(table_name)
    star.test(table_name)
    return star.read(table_name)
