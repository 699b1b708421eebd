"""Consistency audits beyond column-level tests: score reconciliation and schedule validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.events import count_events_by_team
from touchline.functions.expressions import (
    all_not_null,
    named_exprs,
    concat_matching_names,
)
from touchline.functions.football import EDITION_KEY, IS_COMPLETE, IS_GOAL, SIDE_SQL
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.scratch import materialize

ROSTER_PAGE_SIZE = 256


def find_unreconciled_matches(matches_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return completed matches whose goal events do not add up to the recorded score."""
    completed_df = matches_df.where(IS_COMPLETE)
    match_teams_df = completed_df.select("match_id", "home_team_id", "away_team_id")
    event_goals_df = (
        lookup_join(
            count_events_by_team(events_df, goals=IS_GOAL),
            match_teams_df,
            "match_id",
            "inner",
        )
        .select("match_id", "goals", *named_exprs(side=SIDE_SQL))
        .groupBy("match_id")
        .agg(
            *named_exprs(
                home_event_goals="sum(if(side = 'home', goals, 0))",
                away_event_goals="sum(if(side = 'away', goals, 0))",
                unassigned_goals="sum(if(side IS NULL, goals, 0))",
            )
        )
    )
    count_columns = ("home_event_goals", "away_event_goals", "unassigned_goals")
    comparison_df = completed_df.join(event_goals_df, "match_id", "left").selectExpr(
        "match_id",
        "home_team_goals",
        "away_team_goals",
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        "if(home_event_goals IS NULL, 'no_events', 'mismatch') AS issue",
    )
    return comparison_df.where(
        """home_event_goals <> home_team_goals OR away_event_goals <> away_team_goals
           OR unassigned_goals > 0"""
    )


def find_inconsistent_matches(matches_df: DataFrame) -> DataFrame:
    """Return matches that have contradictory fields or duplicate a fixture with a lower id."""
    fixture_key = ["tournament_id", "home_team_id", "away_team_id", "match_date"]
    duplicates_df = (
        matches_df.groupBy(*fixture_key)
        .agg(*named_exprs(first_id="min(match_id)", listings="count(*)"))
        .where("listings > 1")
    )
    violation_conditions = {
        "finished_without_score": f"is_finished AND NOT ({IS_COMPLETE})",
        "listed_twice": "first_id < match_id",
        "plays_itself": "home_team_id = away_team_id",
        "score_goes_down": " OR ".join(
            f"""{side}_halftime_goals > least({side}_fulltime_goals, {side}_goals)
                OR {side}_fulltime_goals > {side}_goals"""
            for side in ("home_team", "away_team")
        ),
    }
    checked_df = lookup_join(matches_df, duplicates_df, fixture_key).selectExpr(
        "match_id",
        f"{concat_matching_names(violation_conditions)} AS faults",
        "nullif(first_id, match_id) AS duplicate_of",
    )
    return checked_df.where("faults <> ''")


def find_fixture_violations(
    matches_df: DataFrame, roster_page_size: int = ROSTER_PAGE_SIZE
) -> DataFrame:
    """Return team pairs in a league season that do not play exactly once at home and once away."""
    fixture_key = (*EDITION_KEY, "home_team_id", "away_team_id")
    league_matches_df = matches_df.where(
        f"startswith(match_round, 'Regular Season') AND {all_not_null(*fixture_key)}"
    )
    fixtures_df = materialize(
        league_matches_df.groupBy(*fixture_key).agg(
            *named_exprs(fixture_count="count(*)")
        )
    )
    invalid_df = fixtures_df.where(
        "home_team_id = away_team_id OR fixture_count > 1"
    ).selectExpr("*", "if(home_team_id = away_team_id, 'self', 'repeated') AS issue")
    missing_df = _find_missing_fixtures(fixtures_df, roster_page_size)
    return invalid_df.unionByName(
        missing_df.selectExpr("*", "0L AS fixture_count", "'missing' AS issue")
    )


def _find_missing_fixtures(fixtures_df: DataFrame, roster_page_size: int) -> DataFrame:
    """Find missing fixtures by subtracting the teams each club hosted from its opponent roster.

    Only missing pairs are exploded into rows. Rosters are hash-bucketed into pages of about
    ``roster_page_size`` clubs, which keeps the arrays small however many clubs an edition has.
    """
    participants_df = fixtures_df.selectExpr(
        *EDITION_KEY, "explode(array(home_team_id, away_team_id)) AS team_id"
    )
    teams_df = participants_df.distinct()
    page_counts_df = teams_df.groupBy(*EDITION_KEY).agg(
        *named_exprs(pages=f"ceil(count(*) / {roster_page_size})")
    )
    teams_with_pages_df = lookup_join(teams_df, page_counts_df, EDITION_KEY, "inner")
    rosters_df = teams_with_pages_df.groupBy(
        *EDITION_KEY, *named_exprs(page="pmod(xxhash64(team_id), pages)")
    ).agg(*named_exprs(roster="collect_list(team_id)"))
    hosted_df = (
        lookup_join(fixtures_df, page_counts_df, EDITION_KEY, "inner")
        .groupBy(
            *EDITION_KEY,
            "home_team_id",
            *named_exprs(page="pmod(xxhash64(away_team_id), pages)"),
        )
        .agg(*named_exprs(hosted="collect_list(away_team_id)"))
    )
    home_team_pages_df = teams_with_pages_df.selectExpr(
        *EDITION_KEY,
        "team_id AS home_team_id",
        "explode(sequence(0L, pages - 1)) AS page",
    )
    with_hosted_df = lookup_join(
        home_team_pages_df, hosted_df, [*EDITION_KEY, "home_team_id", "page"]
    )
    return lookup_join(
        with_hosted_df, rosters_df, [*EDITION_KEY, "page"], "inner"
    ).selectExpr(
        *EDITION_KEY,
        "home_team_id",
        """explode(array_except(roster, array_append(coalesce(hosted, array()), home_team_id)))
           AS away_team_id""",
    )


def dq_goal_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find finished matches whose goal events disagree with the recorded score."""
    return find_unreconciled_matches(
        *read_tables(spark, source, "silver_matches", "silver_events")
    )


def dq_suspect_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find matches with an invalid score or pairing, and duplicates under a different id."""
    return find_inconsistent_matches(read_table(spark, source, "silver_matches"))


def dq_fixture_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Find missing, duplicate and invalid fixtures that would distort a league table."""
    return find_fixture_violations(read_table(spark, source, "silver_matches"))
