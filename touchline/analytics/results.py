"""Reports derived from match results: form, streaks, head-to-head, stadium stats and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import (
    EDITION_KEY,
    IS_COMPLETE,
    IS_VALID_RESULT,
    OUTCOME_SQL,
)
from touchline.gold.dimensions import select_unique_attributes
from touchline.gold.standings import FORM_LENGTH, explode_team_results
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import OrderedGroups, RecentRows, RunningSum
from touchline.sources.inputs import read_table, read_tables

STREAK_KINDS = {"win": "points = 3", "unbeaten": "points > 0", "loss": "points = 0"}

_TOTAL_GOALS_SQL = "bigint(home_team_goals) + away_team_goals"


def compute_match_form(matches: DataFrame) -> DataFrame:
    """Return one row per match and side with running points and pre-match form."""
    results = explode_team_results(
        matches, "match_id", "match_date", *EDITION_KEY
    ).drop("opponent_id")
    team_seasons = OrderedGroups.of(
        results.selectExpr("*", "side = 'away' AS is_away"),
        [*EDITION_KEY, "team_id"],
        ["match_date", "match_id", "is_away"],
    )
    running_stats = team_seasons.scan(
        match_no=RunningSum("1"),
        running_points=RunningSum("points"),
        recent=RecentRows(["result_char", "match_date"], FORM_LENGTH),
    )
    return running_stats.rows().selectExpr(
        "match_id",
        "side",
        "team_id",
        *EDITION_KEY,
        "goals_scored",
        "goals_conceded",
        "points",
        "result_char",
        "int(match_no) AS match_no",
        "running_points",
        f"array_join(reverse(slice(recent.result_char, 2, {FORM_LENGTH})), '') AS form_before",
        "datediff(date(match_date), date(get(recent, 1).match_date)) AS rest_days",
    )


def find_longest_streaks(matches: DataFrame) -> DataFrame:
    """Return each club's longest streak of each kind, keeping the earliest on ties.

    Uses gaps and islands: matches in a streak share a running count of streak-breaking matches.
    """
    valid_matches = matches.where(f"{IS_VALID_RESULT} AND match_date IS NOT NULL")
    results = explode_team_results(valid_matches, "match_id", "match_date").select(
        "team_id", "match_date", "match_id", "points"
    )
    break_counts = {
        f"{kind}_no": RunningSum(f"int(NOT {condition})")
        for kind, condition in STREAK_KINDS.items()
    }
    history = OrderedGroups.of(results, ["team_id"], ["match_date", "match_id"]).scan(
        **break_counts
    )
    stack_args = ", ".join(
        f"'{kind}', {kind}_no, {condition}" for kind, condition in STREAK_KINDS.items()
    )
    streaks = (
        history.rows()
        .selectExpr(
            "*",
            f"stack({len(STREAK_KINDS)}, {stack_args}) AS (kind, run_no, is_in_run)",
        )
        .selectExpr("*", "if(is_in_run, struct(match_date, match_id), NULL) AS member")
        .groupBy("team_id", "kind", "run_no")
        .agg(
            *named_exprs(
                length="count(member)", first="min(member)", last="max(member)"
            )
        )
    )
    longest_streaks = streaks.groupBy("team_id", "kind").agg(
        *named_exprs(
            best="min(struct(-length, run_no, length, first, last))",
            latest_no="max(run_no)",
        )
    )
    return longest_streaks.where("best.length > 0").selectExpr(
        "team_id",
        "kind",
        "best.length AS run_length",
        "best.first.match_id AS first_match_id",
        "best.last.match_id AS last_match_id",
        "best.run_no = latest_no AS is_ongoing",
    )


def compute_head_to_head_stats(matches: DataFrame) -> DataFrame:
    """Aggregate results for each pair of clubs that have met, with the lower id as ``team_a``."""
    results = explode_team_results(
        matches.where(IS_VALID_RESULT), "match_id", "match_date"
    )
    return (
        results.where("team_id < opponent_id")
        .groupBy(*named_exprs(team_a="team_id", team_b="opponent_id"))
        .agg(
            *named_exprs(
                meetings="count(*)",
                wins_a="count_if(points = 3)",
                wins_b="count_if(points = 0)",
                draws="count_if(points = 1)",
                goals_a="sum(goals_scored)",
                goals_b="sum(goals_conceded)",
                last_match_id="max(struct(match_date, match_id)).match_id",
            )
        )
    )


def roll_up_results(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Aggregate results, comebacks and goals by season, tournament, country and grand total."""
    outcomes = matches.where(IS_COMPLETE).selectExpr("*", f"{OUTCOME_SQL} AS outcome")
    count_exprs = {
        "match_count": "count(*)",
        "home_wins": "count_if(outcome = 'home')",
        "draws": "count_if(outcome = 'draw')",
        "away_wins": "count_if(outcome = 'away')",
        "comebacks": """count_if(
            outcome = 'home' AND home_team_halftime_goals < away_team_halftime_goals
            OR outcome = 'away' AND home_team_halftime_goals > away_team_halftime_goals)""",
    }
    edition_totals = outcomes.groupBy(*EDITION_KEY).agg(
        *named_exprs(**count_exprs, goals=f"sum({_TOTAL_GOALS_SQL})")
    )
    countries = select_unique_attributes(
        tournaments, ["tournament_id", "season_year"], "country_name"
    )
    join_keys = {"tournament_id": "tournament_id", "match_season_year": "season_year"}
    rolled_up = (
        lookup_join(edition_totals, countries, join_keys)
        .rollup("country_name", *EDITION_KEY)
        .agg(
            *named_exprs(
                grain="""elt(bit_count(grouping_id()) + 1,
                             'season', 'tournament', 'country', 'total')""",
                **{name: f"sum({name})" for name in count_exprs},
                goals_per_match="sum(goals) / sum(match_count)",
            )
        )
    )
    return rolled_up.select(
        "grain", "country_name", *EDITION_KEY, *count_exprs, "goals_per_match"
    )


def compute_stadium_stats(matches: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Aggregate home results and goals per stadium, with its most frequent home club."""
    venue_team_stats = (
        matches.where(f"{IS_COMPLETE} AND {all_not_null('venue_id')}")
        .groupBy("venue_id", "home_team_id")
        .agg(
            *named_exprs(
                played="count(*)",
                won="count_if(home_team_goals > away_team_goals)",
                scored="sum(home_team_goals)",
                conceded="sum(away_team_goals)",
            )
        )
    )
    measures = {
        "match_count": "sum(played)",
        "home_win_rate": "sum(won) / sum(played)",
        "avg_goal_margin": "sum(scored - conceded) / sum(played)",
        "goals_per_match": "sum(scored + conceded) / sum(played)",
        "main_team_id": "min(if(home_team_id IS NULL, NULL, struct(-played, home_team_id)))"
        ".home_team_id",
    }
    stadium_columns = ("stadium_name", "stadium_capacity", "stadium_surface")
    return lookup_join(
        venue_team_stats.groupBy("venue_id").agg(*named_exprs(**measures)),
        select_unique_attributes(stadiums, ["stadium_id"], *stadium_columns),
        {"venue_id": "stadium_id"},
    ).select("venue_id", *stadium_columns, *measures)


def team_match_form(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per club and match with the result, running points, form and rest days."""
    return compute_match_form(read_table(spark, source, "silver_matches"))


def team_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each club's all-time longest winning, unbeaten and losing streaks."""
    return find_longest_streaks(read_table(spark, source, "silver_matches"))


def head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of clubs that have met."""
    return compute_head_to_head_stats(read_table(spark, source, "silver_matches"))


def results_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll results up from season to tournament, country and grand total, for drill-downs."""
    return roll_up_results(
        *read_tables(spark, source, "silver_matches", "silver_tournaments")
    )


def stadium_home_advantage(spark: SparkSession, source: str) -> DataFrame:
    """Compare stadiums by home results and goals, with capacity, surface and main home club."""
    return compute_stadium_stats(
        *read_tables(spark, source, "silver_matches", "silver_stadiums")
    )
