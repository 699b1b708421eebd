"""Title reports. Teams tied on all tiebreakers share a title; current leaders count as champions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import EDITION_KEY
from touchline.gold.dimensions import get_team_names
from touchline.gold.standings import (
    aggregate_team_records,
    explode_team_results,
    with_position,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import rank_within
from touchline.sources.inputs import read_table, read_tables

_IS_CHAMPION = "championship_position = 1"


def build_valid_standings(matches: DataFrame) -> DataFrame:
    """Build standings, excluding results with a null tournament, season or team."""
    results = explode_team_results(matches, *EDITION_KEY).where(
        all_not_null(*EDITION_KEY, "team_id")
    )
    return with_position(aggregate_team_records(results, *EDITION_KEY), *EDITION_KEY)


def champions(table: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the first-placed teams in the standings with their points lead over the runner-up."""
    top_two = table.where("championship_position <= 2")
    title_stats = top_two.groupBy(*EDITION_KEY).agg(
        *named_exprs(
            is_shared=f"count_if({_IS_CHAMPION}) > 1",
            runner_up_points=f"max(if({_IS_CHAMPION}, NULL, total_points))",
        )
    )
    winners = lookup_join(
        top_two.where(_IS_CHAMPION), title_stats, EDITION_KEY, "inner"
    )
    return lookup_join(winners, get_team_names(teams), "team_id").selectExpr(
        *EDITION_KEY,
        "team_id",
        "team_name",
        "total_points",
        "wins",
        "total_goals_scored",
        "if(is_shared, 0, total_points - runner_up_points) AS lead_points",
        "is_shared",
    )


def count_titles(table: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each tournament's title-winning teams, ranked by title count."""
    title_years_expr = (
        f"sort_array(collect_list(if({_IS_CHAMPION}, match_season_year, NULL)))"
    )
    totals = table.groupBy("tournament_id", "team_id").agg(
        *named_exprs(
            titles=f"count_if({_IS_CHAMPION})",
            title_seasons=f"array_join(CAST({title_years_expr} AS array<string>), ',')",
            seasons_played="count(*)",
        )
    )
    ranked = rank_within(
        totals.where("titles > 0"), ["tournament_id"], ["titles"], "title_rank"
    )
    return lookup_join(ranked, get_team_names(teams), "team_id").select(
        "tournament_id",
        "team_id",
        "team_name",
        "titles",
        "title_seasons",
        "seasons_played",
        "title_rank",
    )


def build_tournament_profiles(table: DataFrame) -> DataFrame:
    """Aggregate standings counts and the highest and lowest champion points per tournament."""

    def earliest_season_by(sort_expr: str) -> str:
        champion_struct = (
            f"if({_IS_CHAMPION}, struct({sort_expr}, match_season_year), NULL)"
        )
        return f"min({champion_struct}).match_season_year"

    return table.groupBy("tournament_id").agg(
        *named_exprs(
            season_count="count(DISTINCT match_season_year)",
            table_rows="count(*)",
            team_count="count(DISTINCT team_id)",
            champion_count=f"count(DISTINCT if({_IS_CHAMPION}, team_id, NULL))",
            best_champion_points=f"max(if({_IS_CHAMPION}, total_points, NULL))",
            best_season=earliest_season_by("-total_points"),
            worst_champion_points=f"min(if({_IS_CHAMPION}, total_points, NULL))",
            worst_season=earliest_season_by("total_points"),
        )
    )


def find_arrivals_and_departures(table: DataFrame) -> DataFrame:
    """Return teams that appear in only one of two consecutive seasons of a tournament.

    Each team is listed under the later season, with its position from the season it played in.
    """
    candidate_movements = table.selectExpr(
        "tournament_id",
        "team_id",
        "championship_position",
        """stack(2, match_season_year, 'joined', try_add(match_season_year, 1), 'left')
           AS (match_season_year, movement)""",
    )
    in_both_seasons = "min(movement) <> max(movement)"
    consecutive_seasons = (
        candidate_movements.groupBy(*EDITION_KEY)
        .agg(*named_exprs(follows=in_both_seasons))
        .where("follows")
    )
    team_movements = candidate_movements.groupBy(*EDITION_KEY, "team_id").agg(
        *named_exprs(
            movement="min(movement)",
            championship_position="min(championship_position)",
            stayed=in_both_seasons,
        )
    )
    return lookup_join(
        team_movements.where("NOT stayed").drop("stayed"),
        consecutive_seasons,
        EDITION_KEY,
        "semi",
    )


def season_champions(spark: SparkSession, source: str) -> DataFrame:
    """Return the champion of every tournament and season, with its record and points lead."""
    matches, teams = read_tables(spark, source, "silver_matches", "silver_teams")
    return champions(build_valid_standings(matches), teams)


def titles_per_team(spark: SparkSession, source: str) -> DataFrame:
    """Count each team's titles per tournament and rank the winners by title count."""
    matches, teams = read_tables(spark, source, "silver_matches", "silver_teams")
    return count_titles(build_valid_standings(matches), teams)


def league_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each tournament: season and team counts, and highest and lowest champion points."""
    return build_tournament_profiles(
        build_valid_standings(read_table(spark, source, "silver_matches"))
    )


def season_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Report promotion and relegation: the teams that joined or left a tournament each season."""
    return find_arrivals_and_departures(
        build_valid_standings(read_table(spark, source, "silver_matches"))
    )
