"""League table variants: all-time, home and away, and by round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import EDITION_KEY, IS_COMPLETE
from touchline.functions.keys import surrogate_key
from touchline.gold.dimensions import get_team_names
from touchline.gold.standings import (
    RECORD_AGGREGATES,
    aggregate_team_records,
    explode_team_results,
    with_position,
)
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.warehouse import Warehouse

_IS_STANDINGS_ELIGIBLE = (
    f"{IS_COMPLETE} AND {all_not_null(*EDITION_KEY, 'home_team_id', 'away_team_id')}"
)

# Match at most three digits, which limits an edition to 1,000 rounds.
_ROUND_NUMBER_SQL = r"try_cast(regexp_extract(match_round, r'\ARegular Season - ([0-9]{1,3})\z') AS int)"
_CUMULATIVE_COLUMNS = (
    "matches_played",
    "wins",
    "total_goals_scored",
    "goal_difference",
    "total_points",
)


def compute_all_time_stats(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate each club's record across all tournaments and seasons."""
    records = lookup_join(
        aggregate_team_records(explode_team_results(matches)),
        get_team_names(teams),
        "team_id",
    )
    return records.select(
        surrogate_key("team_id").alias("team_fk"), *RECORD_AGGREGATES, "team_name"
    )


def build_home_away_standings(matches: DataFrame) -> DataFrame:
    """Build home, away and overall standings per edition from completed matches."""
    results = explode_team_results(matches.where(_IS_STANDINGS_ELIGIBLE), *EDITION_KEY)
    results_by_scope = results.selectExpr(
        "*", "explode(array(side, 'overall')) AS scope"
    )
    return with_position(
        aggregate_team_records(results_by_scope, *EDITION_KEY, "scope"),
        *EDITION_KEY,
        "scope",
    )


def build_standings_by_round(matches: DataFrame) -> DataFrame:
    """Compute each club's cumulative record and position after every round of its edition.

    The collected arrays and window partitions hold one entry per round, so they stay small.
    """
    eligible_matches = matches.where(_IS_STANDINGS_ELIGIBLE).selectExpr(
        "*", f"{_ROUND_NUMBER_SQL} AS round_no"
    )
    eligible_matches = eligible_matches.where(all_not_null("round_no"))
    edition_rounds = eligible_matches.groupBy(*EDITION_KEY).agg(
        *named_exprs(calendar="collect_set(round_no)")
    )
    round_stats = aggregate_team_records(
        explode_team_results(eligible_matches, *EDITION_KEY, "round_no"),
        *EDITION_KEY,
        "round_no",
    )
    map_entry_sql = f"struct(round_no, struct({', '.join(_CUMULATIVE_COLUMNS)}))"
    stats_by_team = round_stats.groupBy(*EDITION_KEY, "team_id").agg(
        *named_exprs(gains=f"map_from_entries(collect_list({map_entry_sql}))")
    )
    team_rounds = (
        lookup_join(stats_by_team, edition_rounds, EDITION_KEY, "inner")
        .selectExpr(*EDITION_KEY, "team_id", "gains", "explode(calendar) AS round_no")
        .selectExpr(*EDITION_KEY, "round_no", "team_id", "gains[round_no] AS gain")
    )
    season_window = (
        f"OVER (PARTITION BY {', '.join(EDITION_KEY)}, team_id ORDER BY round_no)"
    )
    running_totals = team_rounds.selectExpr(
        *EDITION_KEY,
        "round_no",
        "team_id",
        *(
            f"sum(coalesce(gain.{name}, 0)) {season_window} AS {name}"
            for name in _CUMULATIVE_COLUMNS
        ),
    )
    return with_position(running_totals, *EDITION_KEY, "round_no").selectExpr(
        "*",
        f"lag(championship_position) {season_window} - championship_position AS position_change",
    )


def league_table_all_time(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the all-time league table, counting every match, including unplayed ones."""
    records = compute_all_time_stats(
        *read_tables(spark, source, "silver_matches", "silver_teams")
    )
    return Warehouse(spark, warehouse).table("league_table_all_time").replace(records)


def league_table_home_away(spark: SparkSession, source: str) -> DataFrame:
    """Build home, away and overall league tables from completed matches."""
    return build_home_away_standings(read_table(spark, source, "silver_matches"))


def league_table_by_round(spark: SparkSession, source: str) -> DataFrame:
    """Build the league table as of each round, with each club's position change."""
    return build_standings_by_round(read_table(spark, source, "silver_matches"))
