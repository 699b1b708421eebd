"""Player reports: top scorers, season totals, club spells and attributes as of kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.events import distinct_events, with_match_columns
from touchline.functions import football
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import (
    EDITION_KEY,
    IS_SCORED_GOAL,
    IS_SUBSTITUTION,
    is_identified,
)
from touchline.gold.dimensions import TRACKED_PLAYER_COLUMNS
from touchline.operators.dimensions import deduplicate_snapshots
from touchline.operators.layout import repartition_by_size
from touchline.operators.ordered import (
    OrderedGroups,
    RecentRows,
    RunningSum,
    join_as_of,
    rank_within,
)
from touchline.sources.inputs import read_tables

TOP_SCORERS = 10

# The action an event credits to its ``player_id`` and its ``assist_player_id``, respectively.
_PLAYER_ACTION_SQL = f"""CASE WHEN {IS_SCORED_GOAL} THEN 'goals'
                      WHEN {football.IS_OWN_GOAL} THEN 'own_goals'
                      WHEN {football.IS_YELLOW_CARD} THEN 'yellow_cards'
                      WHEN {football.IS_RED_CARD} THEN 'red_cards'
                      WHEN {IS_SUBSTITUTION} THEN 'subbed_off' END"""
_ASSIST_ACTION_SQL = f"""CASE WHEN {IS_SCORED_GOAL} AND NOT player_id <=> assist_player_id THEN 'assists'
                      WHEN {IS_SUBSTITUTION} THEN 'subbed_on' END"""
_ACTIONS = (
    "goals",
    "own_goals",
    "assists",
    "yellow_cards",
    "red_cards",
    "subbed_off",
    "subbed_on",
)


def rank_top_scorers(
    events: DataFrame, matches: DataFrame, places: int = TOP_SCORERS
) -> DataFrame:
    """Return each edition's top scorers up to rank ``places``, including ties."""
    goals = distinct_events(
        events.where(f"{IS_SCORED_GOAL} AND {is_identified()}"),
        "player_id",
        "player_name",
        is_penalty=football.IS_PENALTY,
    )
    totals = (
        with_match_columns(
            goals, matches.where(all_not_null(*EDITION_KEY)), *EDITION_KEY
        )
        .groupBy(*EDITION_KEY, "player_id")
        .agg(
            *named_exprs(
                player_name="max(player_name)",
                goals="count(*)",
                penalties="count_if(is_penalty)",
                scoring_matches="count(DISTINCT match_id)",
            )
        )
    )
    return rank_within(totals, EDITION_KEY, ["goals"], "scorer_rank").where(
        f"scorer_rank <= {places}"
    )


def compute_season_totals(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count matches, goals, assists, cards and substitutions per player and season."""
    classified_events = distinct_events(
        events,
        "player_id",
        "assist_player_id",
        as_player=_PLAYER_ACTION_SQL,
        as_assist=_ASSIST_ACTION_SQL,
    )
    season_matches = matches.where(all_not_null("match_season_year"))
    actions = with_match_columns(
        classified_events, season_matches, "match_season_year"
    ).selectExpr(
        "match_season_year",
        "match_id",
        "stack(2, player_id, as_player, assist_player_id, as_assist) AS (player_id, action)",
    )
    count_exprs = {action: f"count_if(action = '{action}')" for action in _ACTIONS}
    appearance_key = ["match_season_year", "player_id", "match_id"]
    return (
        repartition_by_size(
            actions.where(is_identified()),
            appearance_key,
            2 * events.count(),
            ranges=True,
        )
        .groupBy("match_season_year", "player_id")
        .agg(*named_exprs(match_count="count(DISTINCT match_id)", **count_exprs))
    )


def build_club_spells(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for one club into spells.

    Own goals are excluded because they are recorded under the opposing club.
    """
    event_players = (
        events.where("team_id IS NOT NULL AND event_detail IS DISTINCT FROM 'Own Goal'")
        .selectExpr(
            "match_src_id AS match_id",
            "team_id",
            "stack(2, player_id, assist_player_id) AS player_id",
        )
        .where(is_identified())
    )
    row_count = 2 * events.count()
    appearances = repartition_by_size(
        event_players, ["match_id", "player_id"], row_count
    ).distinct()
    dated_appearances = with_match_columns(
        appearances, matches.where(all_not_null("match_date")), "match_date"
    )
    previous_team = "get(teams, 1).team_id"
    careers = (
        OrderedGroups.of(
            dated_appearances,
            ["player_id"],
            ["match_date", "match_id", "team_id"],
            row_count,
        )
        .scan(teams=RecentRows(["team_id"]))
        .scan(spell=RunningSum(f"int({previous_team} IS DISTINCT FROM team_id)"))
        .rows()
    )
    return careers.groupBy(
        "player_id", *named_exprs(spell_no="int(spell)"), "team_id"
    ).agg(
        *named_exprs(
            first_match_date="min(match_date)",
            last_match_date="max(match_date)",
            appearances="count(*)",
            previous_team_id=f"max(nullif({previous_team}, team_id))",
        )
    )


def join_players_as_of_kick_off(
    events: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Join each event to its player's latest snapshot from before kick-off."""
    dated_events = with_match_columns(
        distinct_events(events, "player_id"), matches, "match_date", how="left"
    )
    snapshots = deduplicate_snapshots(
        players, "player_id", "ingestion_date", TRACKED_PLAYER_COLUMNS
    )
    return join_as_of(
        dated_events.drop("match_id"),
        snapshots.withColumnRenamed("ingestion_date", "snapshot_date"),
        key="player_id",
        row_id="event_sk",
        row_time="match_date",
        version_time="snapshot_date",
    )


def top_scorers(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top ten scorers of every tournament and season."""
    return rank_top_scorers(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )


def player_season_stats(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate events into season totals for both registered and unregistered players."""
    return compute_season_totals(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )


def player_club_spells(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each player's club history from events, including transfers and returns."""
    return build_club_spells(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )


def events_player_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each event with the player's point-in-time record as of kick-off."""
    return join_players_as_of_kick_off(
        *read_tables(spark, source, "silver_events", "silver_matches", "silver_players")
    )
