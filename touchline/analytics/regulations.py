"""Competition rules that need both matches and events: additional tie-breaks and suspensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.events import (
    distinct_events,
    count_events_by_team,
    with_match_columns,
)
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import (
    EDITION_KEY,
    IS_VALID_RESULT,
    IS_RED_CARD,
    IS_YELLOW_CARD,
    is_identified,
)
from touchline.gold.standings import (
    TIE_BREAKS,
    aggregate_team_records,
    explode_team_results,
)
from touchline.operators.joins import lookup_join
from touchline.operators.layout import repartition_by_size
from touchline.operators.ordered import (
    OrderedGroups,
    RecentRows,
    RunningSum,
    rank_within,
)
from touchline.sources.inputs import read_tables
from touchline.sources.scratch import materialize

YELLOWS_PER_BAN = 3

_CLUB_EDITION_KEY = (*EDITION_KEY, "team_id")
_IS_BOOKING = f"{IS_YELLOW_CARD} OR {IS_RED_CARD}"


def build_standings_with_tie_breaks(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Build standings from completed matches, applying additional tie-breaks.

    Clubs still tied after the standard tie-breaks are ranked by head-to-head points, then by fewest
    red cards, then by fewest yellow cards.
    """
    valid_matches = matches.where(f"{IS_VALID_RESULT} AND {all_not_null(*EDITION_KEY)}")
    results = explode_team_results(valid_matches, *EDITION_KEY)
    records = materialize(
        aggregate_team_records(results, *EDITION_KEY).select(
            *_CLUB_EDITION_KEY, *TIE_BREAKS
        )
    )
    extra_tie_breaks = ["head_to_head_points", "red_cards", "yellow_cards"]
    standings = lookup_join(
        records, _compute_head_to_head_points(results, records), _CLUB_EDITION_KEY
    )
    standings = lookup_join(
        standings, _count_cards_per_club(events, valid_matches), _CLUB_EDITION_KEY
    ).fillna(0, extra_tie_breaks)
    with_sort_keys = standings.selectExpr(
        "*", "-red_cards AS _fewer_reds", "-yellow_cards AS _fewer_yellows"
    )
    order_by = [*TIE_BREAKS, "head_to_head_points", "_fewer_reds", "_fewer_yellows"]
    ranked = rank_within(with_sort_keys, EDITION_KEY, order_by, "championship_position")
    return ranked.drop("_fewer_reds", "_fewer_yellows")


def _compute_head_to_head_points(results: DataFrame, records: DataFrame) -> DataFrame:
    """Sum points against tied opponents, using match results to avoid a self-join of tied clubs."""
    team_tie_breaks = records.selectExpr(
        *_CLUB_EDITION_KEY, f"array({', '.join(TIE_BREAKS)}) AS level"
    )
    opponent_tie_breaks = team_tie_breaks.toDF(
        *EDITION_KEY, "opponent_id", "opponent_level"
    )
    return (
        lookup_join(
            lookup_join(results, team_tie_breaks, _CLUB_EDITION_KEY),
            opponent_tie_breaks,
            [*EDITION_KEY, "opponent_id"],
        )
        .where("level = opponent_level")
        .groupBy(*_CLUB_EDITION_KEY)
        .agg(*named_exprs(head_to_head_points="sum(points)"))
    )


def _count_cards_per_club(events: DataFrame, matches: DataFrame) -> DataFrame:
    card_counts = count_events_by_team(
        events.where(_IS_BOOKING), reds=IS_RED_CARD, yellows=IS_YELLOW_CARD
    )
    return (
        with_match_columns(card_counts, matches, *EDITION_KEY)
        .groupBy(*_CLUB_EDITION_KEY)
        .agg(*named_exprs(red_cards="sum(reds)", yellow_cards="sum(yellows)"))
    )


def compute_suspensions(
    matches: DataFrame, events: DataFrame, yellows_per_ban: int = YELLOWS_PER_BAN
) -> DataFrame:
    """Return one row per ban with the triggering match, the banned match and a violation flag.

    A red card, or every ``yellows_per_ban`` yellows for a club in an edition, bans a player from the
    club's next completed match in that edition. ``banned_match_id`` is null if there is none yet.
    """
    valid_matches = matches.where(
        f"{IS_VALID_RESULT} AND {all_not_null(*EDITION_KEY, 'match_date')}"
    )
    bans = _find_ban_triggers(valid_matches, events, yellows_per_ban)
    scheduled_bans = materialize(
        lookup_join(
            bans, _get_next_matches(valid_matches), ["match_id", "team_id"], "inner"
        )
    )
    join_keys = ["banned_match_id", "player_id"]
    appearances = events.selectExpr(
        "match_src_id AS banned_match_id",
        "stack(2, player_id, assist_player_id) AS player_id",
        "true AS appeared",
    ).where(f"{is_identified()} AND {all_not_null('banned_match_id')}")
    # The join shuffles appearances to match the bans' partitioning, so size it by appearance count.
    banned_players = repartition_by_size(
        scheduled_bans.select(*join_keys), join_keys, 2 * events.count()
    )
    violations = appearances.join(banned_players, join_keys, "semi").distinct()
    return lookup_join(scheduled_bans, violations, join_keys).selectExpr(
        *bans.columns, "banned_match_id", "appeared IS TRUE AS appeared_anyway"
    )


def _find_ban_triggers(
    matches: DataFrame, events: DataFrame, yellows_per_ban: int
) -> DataFrame:
    card_events = events.where(f"({_IS_BOOKING}) AND {is_identified()}")
    cards = distinct_events(card_events, "team_id", "player_id", is_red=IS_RED_CARD)
    enriched_cards = with_match_columns(
        cards, matches, *EDITION_KEY, "match_date", "home_team_id", "away_team_id"
    )
    valid_cards = enriched_cards.where("team_id IN (home_team_id, away_team_id)")
    card_count = card_events.count()
    bookings = (
        repartition_by_size(valid_cards, ["match_id", "player_id"], card_count)
        .groupBy(*_CLUB_EDITION_KEY, "player_id", "match_date", "match_id")
        .agg(*named_exprs(yellows="count_if(NOT is_red)", sent_off="bool_or(is_red)"))
    )
    return (
        OrderedGroups.of(
            bookings,
            [*_CLUB_EDITION_KEY, "player_id"],
            ["match_date", "match_id"],
            card_count,
        )
        .scan(so_far=RunningSum("yellows"))
        .where(f"sent_off OR so_far % {yellows_per_ban} < yellows")
        .rows()
        .selectExpr(
            *_CLUB_EDITION_KEY,
            "player_id",
            "match_id",
            "if(sent_off, 'red_card', 'yellow_cards') AS reason",
        )
    )


def _get_next_matches(matches: DataFrame) -> DataFrame:
    order_by = ["match_date", "match_id"]
    fixtures = explode_team_results(matches, *EDITION_KEY, *order_by).select(
        *_CLUB_EDITION_KEY, *order_by
    )
    return (
        OrderedGroups.of(fixtures, _CLUB_EDITION_KEY, order_by)
        .scan(backwards=True, later=RecentRows(["match_id"]))
        .rows()
        .selectExpr("match_id", "team_id", "get(later, 1).match_id AS banned_match_id")
    )


def league_table_full_tiebreaks(spark: SparkSession, source: str) -> DataFrame:
    """Build league tables with remaining ties broken by head-to-head points, then card counts."""
    return build_standings_with_tie_breaks(
        *read_tables(spark, source, "silver_matches", "silver_events")
    )


def player_suspensions(spark: SparkSession, source: str) -> DataFrame:
    """List card suspensions and flag players who appeared in a match while suspended."""
    return compute_suspensions(
        *read_tables(spark, source, "silver_matches", "silver_events")
    )
