"""Compute league standings from match results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.expressions import named_exprs
from touchline.functions.football import EDITION_KEY
from touchline.functions.keys import serialize_key, surrogate_key
from touchline.gold.dimensions import (
    select_unique_attributes,
    team_dimension,
    tournament_dimension,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import rank_within

FORM_LENGTH = 5

# Match columns required to compute standings.
SCORE_COLUMNS = (
    "match_id",
    *EDITION_KEY,
    "home_team_id",
    "away_team_id",
    "home_team_goals",
    "away_team_goals",
)

RECORD_AGGREGATES = {
    "matches_played": "count(*)",
    "wins": "count_if(points = 3)",
    "draws": "count_if(points = 1)",
    "losses": "count_if(points = 0)",
    "total_goals_scored": "sum(goals_scored)",
    "total_goals_conceded": "sum(goals_conceded)",
    "goal_difference": "sum(goals_scored) - sum(goals_conceded)",
    "total_points": "sum(points)",
}

# Official ranking order: points, then wins, goal difference and goals scored.
TIE_BREAKS = ("total_points", "wins", "goal_difference", "total_goals_scored")

_STANDINGS_KEY = ("tournament_sk", "match_season_year")


def explode_team_results(
    matches: DataFrame,
    *passthrough_columns: str,
    teams: Sequence[str] = ("home_team_id", "away_team_id"),
) -> DataFrame:
    """Unpivot each match into a home team row and an away team row in a single scan.

    A win is 3 points and 'V', a draw 1 and 'E'. Anything else is 0 and 'D', including matches
    with a null score, so filter out unplayed matches first if they should not count as losses.
    """
    home_column, away_column = teams
    unpivoted_df = matches.selectExpr(
        *passthrough_columns,
        f"""stack(2, 'home', {home_column}, {away_column}, home_team_goals, away_team_goals,
                     'away', {away_column}, {home_column}, away_team_goals, home_team_goals)
            AS (side, team_id, opponent_id, goals_scored, goals_conceded)""",
    )
    points_df = unpivoted_df.selectExpr(
        "*",
        """CASE WHEN goals_scored > goals_conceded THEN 3
                WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END AS points""",
    )
    return points_df.selectExpr(
        "*", "decode(points, 3, 'V', 1, 'E', 'D') AS result_char"
    )


def aggregate_team_records(results: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate results, goals and points by ``group_columns`` and team."""
    return results.groupBy(*group_columns, "team_id").agg(
        *named_exprs(**RECORD_AGGREGATES)
    )


def with_position(team_stats: DataFrame, *group_columns: str) -> DataFrame:
    """Add each team's rank within its group. Teams equal on every tie-breaker share a rank."""
    return rank_within(team_stats, group_columns, TIE_BREAKS, "championship_position")


def standings(matches: DataFrame) -> DataFrame:
    """Compute each team's statistics and position per edition, keyed by source ids."""
    return with_position(
        aggregate_team_records(
            explode_team_results(matches, *EDITION_KEY), *EDITION_KEY
        ),
        *EDITION_KEY,
    )


def compute_recent_form(results: DataFrame, *group_columns: str) -> DataFrame:
    """Concatenate each team's last five result codes, oldest first.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most
    five rows per team and the collected list never exceeds five elements.
    """
    team_key = [*group_columns, "team_id"]
    newest_first = "match_date DESC NULLS LAST, match_src_id DESC, side"
    ranked_df = results.selectExpr(
        *team_key,
        "result_char",
        f"row_number() OVER (PARTITION BY {', '.join(team_key)} ORDER BY {newest_first}) AS age",
    )
    result_codes_expr = (
        "sort_array(collect_list(struct(age, result_char)), false).result_char"
    )
    return (
        ranked_df.where(f"age <= {FORM_LENGTH}")
        .groupBy(*team_key)
        .agg(*named_exprs(ultimos_5=f"array_join({result_codes_expr}, '')"))
    )


def wide_league_table(
    fact_matches: DataFrame, dim_teams: DataFrame, dim_tournaments: DataFrame
) -> DataFrame:
    """Build the denormalized league table for reporting: statistics, form, position and names."""
    return _join_dimensions(_rank_with_form(fact_matches), dim_teams, dim_tournaments)


def wide_league_table_from_sources(
    matches: DataFrame, teams: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Build the wide league table from silver, hashing keys per output row instead of per match."""
    fact_column_mapping = {
        "match_id": "match_src_id",
        "home_team_id": "home_team_sk",
        "away_team_id": "away_team_sk",
    }
    renamed_df = matches.withColumnsRenamed(fact_column_mapping)
    unhashed_df = renamed_df.withColumn("tournament_sk", serialize_key(*EDITION_KEY))
    surrogate_key_exprs = {
        name: surrogate_key(name) for name in ("tournament_sk", "team_id")
    }
    return _join_dimensions(
        _rank_with_form(unhashed_df).withColumns(surrogate_key_exprs),
        team_dimension(teams, keep_repeats=True),
        tournament_dimension(tournaments, keep_repeats=True),
    )


def _rank_with_form(fact_matches: DataFrame) -> DataFrame:
    results = explode_team_results(
        fact_matches,
        *_STANDINGS_KEY,
        "match_date",
        "match_src_id",
        teams=("home_team_sk", "away_team_sk"),
    )
    # Both sides are already partitioned by the join keys, so the join needs no shuffle. Null keys
    # never match, so rows with a null team or season get a null form.
    team_stats = aggregate_team_records(results, *_STANDINGS_KEY).join(
        compute_recent_form(results, *_STANDINGS_KEY),
        [*_STANDINGS_KEY, "team_id"],
        "left",
    )
    return with_position(team_stats, *_STANDINGS_KEY)


def _join_dimensions(
    ranked_df: DataFrame, dim_teams: DataFrame, dim_tournaments: DataFrame
) -> DataFrame:
    edition_key = ["tournament_sk", "season_year"]
    season_columns = ("season_start", "season_end", "is_current_season")
    seasons = select_unique_attributes(dim_tournaments, edition_key, *season_columns)
    enriched_df = lookup_join(
        ranked_df, seasons, dict(zip(_STANDINGS_KEY, edition_key, strict=True))
    )
    team_names = select_unique_attributes(dim_teams, ["team_sk"], "team_name")
    return lookup_join(enriched_df, team_names, {"team_id": "team_sk"}).selectExpr(
        *_STANDINGS_KEY,
        "team_id AS team_fk",
        "team_name",
        *season_columns,
        *RECORD_AGGREGATES,
        "ultimos_5",
        "championship_position",
    )
