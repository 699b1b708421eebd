"""In-match reports on goals, cards, substitutions and referees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.events import (
    distinct_events,
    count_events_by_team,
    with_match_columns,
    with_side,
)
from touchline.functions import football
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import (
    IS_GOAL,
    IS_RED_CARD,
    IS_SCORED_GOAL,
    IS_SUBSTITUTION,
)
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import OrderedGroups, RunningSum
from touchline.sources.inputs import read_tables

# Bucket by clock minute, so stoppage time stays in its own half.
_PERIOD_SQL = """CASE WHEN minute > 90 THEN '91+'
                  WHEN minute >= 1 THEN elt(int(ceil(minute / 15)),
                       '01-15', '16-30', '31-45', '46-60', '61-75', '76-90')
                  ELSE 'unknown' END"""

# Referee names in the feed may be padded, uppercased or followed by a comma and a country.
_NORMALIZED_REFEREE_SQL = "lower(trim(substring_index(match_referee, ',', 1)))"


def build_score_timelines(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each goal with the running score and its effect for the scoring side."""
    goals = distinct_events(events.where(IS_GOAL), "team_id", "match_minute_abs")
    goals_with_side = with_side(
        with_match_columns(goals, matches, "home_team_id", "away_team_id")
    ).selectExpr(
        "match_id",
        "match_minute_abs IS NULL AS is_untimed",
        "match_minute_abs",
        "event_sk",
        "side",
    )
    ordered_goals = OrderedGroups.of(
        goals_with_side, ["match_id"], ["is_untimed", "match_minute_abs", "event_sk"]
    )
    scores = ordered_goals.scan(
        home=RunningSum("int(side = 'home')"), away=RunningSum("int(side = 'away')")
    ).rows()
    return scores.selectExpr(
        "*", "if(side = 'home', home - away, away - home) AS lead"
    ).selectExpr(
        "event_sk",
        "match_id",
        "int(home + away) AS goal_no",
        "match_minute_abs",
        "side",
        "int(home) AS home_score",
        "int(away) AS away_score",
        """CASE WHEN lead > 1 THEN 'extends_lead' WHEN lead = 1 THEN 'takes_lead'
                WHEN lead = 0 THEN 'equalises' ELSE 'cuts_deficit' END AS effect""",
    )


def aggregate_events_by_period(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count events per season and 15-minute period, with each period's share of season goals."""
    conditions = {
        "goals": IS_GOAL,
        "cards": football.IS_CARD,
        "substitutions": IS_SUBSTITUTION,
        "stoppage_goals": f"{IS_GOAL} AND extra_time > 0",
    }
    flagged = distinct_events(events, period=_PERIOD_SQL, **conditions)
    totals = (
        with_match_columns(flagged, matches, "match_season_year", how="left")
        .groupBy("match_season_year", "period")
        .agg(
            *named_exprs(
                event_count="count(*)",
                **{name: f"count_if({name})" for name in conditions},
            )
        )
    )
    # A season has at most eight periods, so window partitions stay small.
    season_goals = "sum(goals) OVER (PARTITION BY match_season_year)"
    return totals.selectExpr("*", f"try_divide(goals, {season_goals}) AS goal_share")


def compute_referee_stats(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate cards and penalties per referee over finished matches with at least one event."""
    finished_matches = matches.where("is_finished").selectExpr(
        "*", f"{_NORMALIZED_REFEREE_SQL} AS referee"
    )
    event_counts = count_events_by_team(
        events,
        yellows=football.IS_YELLOW_CARD,
        reds=IS_RED_CARD,
        penalties=football.IS_PENALTY,
    )
    totals = (
        with_match_columns(
            event_counts,
            finished_matches.where("referee <> ''"),
            "referee",
            "home_team_id",
            "away_team_id",
        )
        .groupBy("referee")
        .agg(
            *named_exprs(
                match_count="count(DISTINCT match_id)",
                yellow_cards="sum(yellows)",
                red_cards="sum(reds)",
                home_cards="sum(if(team_id = home_team_id, yellows + reds, 0))",
                away_cards="sum(if(team_id = away_team_id, yellows + reds, 0))",
                penalties="sum(penalties)",
            )
        )
    )
    return totals.selectExpr(
        "*", "(yellow_cards + red_cards) / match_count AS cards_per_match"
    )


def compute_first_red_card_impact(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count goals before and after the first red card of each finished match.

    Goals are reported as scored or conceded by the carded side.
    """
    timed_events = events.where(all_not_null("match_minute_abs"))
    team_columns = ("home_team_id", "away_team_id")
    red_cards = timed_events.where(IS_RED_CARD).withColumnRenamed(
        "match_src_id", "match_id"
    )
    first_red_cards = (
        with_side(
            with_match_columns(red_cards, matches.where("is_finished"), *team_columns)
        )
        .groupBy("match_id", *team_columns)
        .agg(*named_exprs(red="min(struct(match_minute_abs, event_sk, side, team_id))"))
    )
    # Include the red cards so that a match without goals still has a row.
    goals_and_cards = distinct_events(
        timed_events.where(f"{IS_GOAL} OR {IS_RED_CARD}"),
        "team_id",
        "match_minute_abs",
        is_goal=IS_GOAL,
    )
    flagged = with_side(
        lookup_join(goals_and_cards, first_red_cards, "match_id", "inner")
    ).selectExpr(
        "match_id",
        "red.side",
        "red.team_id",
        "red.match_minute_abs AS red_minute",
        "is_goal AND side = red.side AS scored",
        "is_goal AND side <> red.side AS conceded",
        "(match_minute_abs, event_sk) < (red.match_minute_abs, red.event_sk) AS is_before",
    )
    return flagged.groupBy("match_id", "side", "team_id", "red_minute").agg(
        *named_exprs(
            scored_before="count_if(scored AND is_before)",
            conceded_before="count_if(conceded AND is_before)",
            scored_after="count_if(scored AND NOT is_before)",
            conceded_after="count_if(conceded AND NOT is_before)",
        )
    )


def compute_substitution_stats(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate substitutions and goals by substitutes per club and season."""
    valid_events = events.where(all_not_null("team_id", "match_minute_abs"))
    substitutes = (
        valid_events.where(
            f"{IS_SUBSTITUTION} AND {football.is_identified('assist_player_id')}"
        )
        .groupBy(
            *named_exprs(match_id="match_src_id"),
            "team_id",
            *named_exprs(scorer="assist_player_id"),
        )
        .agg(*named_exprs(came_on="min(match_minute_abs)"))
    )
    goals_and_subs = distinct_events(
        valid_events.where(f"{IS_SUBSTITUTION} OR {IS_SCORED_GOAL}"),
        "team_id",
        "match_minute_abs",
        is_goal=IS_SCORED_GOAL,
        scorer=f"if({IS_SCORED_GOAL}, player_id, NULL)",
    )
    season_matches = matches.where(all_not_null("match_season_year"))
    return (
        lookup_join(
            with_match_columns(goals_and_subs, season_matches, "match_season_year"),
            substitutes,
            substitutes.columns[:3],
        )
        .selectExpr("*", "bigint(match_minute_abs) - came_on AS wait")
        .groupBy("team_id", "match_season_year")
        .agg(
            *named_exprs(
                substitutions="count_if(NOT is_goal)",
                goals="count_if(is_goal)",
                bench_goals="count_if(wait >= 0)",
                avg_minutes_to_goal="avg(if(wait >= 0, wait, NULL))",
            )
        )
    )


def match_score_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Build each match's goal-by-goal score timeline from its events."""
    return build_score_timelines(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )


def events_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Report goals, cards and substitutions by season and match period."""
    return aggregate_events_by_period(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )


def referee_discipline(spark: SparkSession, source: str) -> DataFrame:
    """Report cards and penalties per referee, with cards split by home and away side."""
    return compute_referee_stats(
        *read_tables(spark, source, "silver_matches", "silver_events")
    )


def red_card_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure the impact of a match's first red card on the carded side."""
    return compute_first_red_card_impact(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )


def substitute_goals(spark: SparkSession, source: str) -> DataFrame:
    """Report goals scored by substitutes per club and season."""
    return compute_substitution_stats(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )
