"""The match and event fact tables. Surrogate keys are computed, so no dimension join is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.expressions import named_exprs
from touchline.functions.keys import surrogate_key
from touchline.operators.joins import lookup_join
from touchline.operators.layout import clustered, with_scaled_shuffle_partitions

MATCH_CONTEXT_COLUMNS = ("match_date", "match_season_year")
LOAD_TIME_COLUMN = "silver_ingestion_date"

# Each fact's surrogate key is the hash of this id, so both identify the same rows.
FACT_ID_COLUMNS = {"fact_matches": "match_src_id", "fact_events": "event_src_id"}

# Files are range-clustered on these columns, so a load or query for one period skips other files.
MATCH_CLUSTER_COLUMNS = ("match_season_year", "match_date", "match_src_id")
# Sorting a season's events by date would interleave its tournaments, spreading repeated player
# keys too widely to compress well.
EVENT_CLUSTER_COLUMNS = ("match_season_year", "match_src_id", "event_src_id")

_MATCH_KEYS = {
    "match_sk": ["match_id"],
    "home_team_sk": ["home_team_id"],
    "away_team_sk": ["away_team_id"],
    "venue_sk": ["venue_id"],
    "tournament_sk": ["tournament_id", "match_season_year"],
}
_MATCH_VALUES = (
    "match_date",
    "match_season_year",
    "match_round",
    "match_status",
    "match_referee",
    "home_team_goals",
    "away_team_goals",
    "home_team_halftime_goals",
    "away_team_halftime_goals",
    "home_team_fulltime_goals",
    "away_team_fulltime_goals",
    "is_finished",
)
_EVENT_KEYS = {
    "event_sk": ["event_src_id"],
    "match_sk": ["match_src_id"],
    "player_sk": ["player_id"],
    "team_sk": ["team_id"],
    "assist_player_sk": ["assist_player_id"],
}
_EVENT_VALUES = {
    "match_src_id": "match_src_id",
    "match_minute_abs": "match_minute_abs",
    "match_minute": "minute",
    "extra_time": "extra_time",
    "event_type": "event_type",
    "event_detail": "event_detail",
    "comments": "comments",
    LOAD_TIME_COLUMN: "ingestion_date",
}


def match_fact(matches: DataFrame, also_keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per match, played or not. ``also_keep`` retains extra source columns."""
    primary_key, *foreign_keys = (
        surrogate_key(*ids).alias(name) for name, ids in _MATCH_KEYS.items()
    )
    return matches.select(
        primary_key,
        *named_exprs(match_src_id="match_id"),
        *foreign_keys,
        *_MATCH_VALUES,
        *named_exprs(silver_ingestion_date="ingestion_date"),
        *also_keep,
    )


def clustered_match_fact(
    matches: DataFrame, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Build the full ``match_fact``, clustered for writing."""
    return match_fact(
        clustered(matches, [*MATCH_CLUSTER_COLUMNS[:-1], "match_id"]), also_keep
    )


def build_event_fact_without_context(events: DataFrame) -> DataFrame:
    """Build the event fact without the denormalized match columns."""
    return _with_surrogate_keys(_project_event_columns(events))


def build_event_fact_rows(events: DataFrame, fact_matches: DataFrame) -> DataFrame:
    """Build a fact row per input row, denormalizing match date and season to save a join later."""
    return with_event_surrogate_keys(build_unkeyed_event_rows(events, fact_matches))


def build_unkeyed_event_rows(events: DataFrame, fact_matches: DataFrame) -> DataFrame:
    """Build event fact rows with source ids, which are far cheaper to shuffle than their hashes."""
    return lookup_join(
        _project_event_columns(events),
        select_match_context(fact_matches),
        "match_src_id",
    )


def with_event_surrogate_keys(unkeyed_events: DataFrame) -> DataFrame:
    """Convert the output of ``build_unkeyed_event_rows`` to fact rows with surrogate keys."""
    return _with_surrogate_keys(unkeyed_events, *MATCH_CONTEXT_COLUMNS)


def event_fact(
    events: DataFrame, fact_matches: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Build the full event fact, with one row per event, clustered for writing.

    Deduplication shares the clustering shuffle. Keys are hashed last, so only ids are shuffled.
    """
    row_count = events.count()
    unkeyed_events = build_unkeyed_event_rows(
        with_scaled_shuffle_partitions(events, row_count), fact_matches
    )
    clustered_events = clustered(
        unkeyed_events,
        EVENT_CLUSTER_COLUMNS,
        distinct=not keep_repeats,
        row_count=row_count,
    )
    return with_event_surrogate_keys(clustered_events)


def select_match_context(fact_matches: DataFrame) -> DataFrame:
    """Select the join key and the match columns that are denormalized onto events."""
    return fact_matches.selectExpr(
        "match_src_id", "date(match_date) AS match_date", "match_season_year"
    )


def _project_event_columns(events: DataFrame) -> DataFrame:
    """Select the event fact's columns, leaving names to the dimensions.

    Correlated columns are adjacent to improve compression.
    """
    string_columns = (
        "event_type",
        "event_detail",
        "comments",
        "player_id",
        "assist_player_id",
    )
    leading_columns = {
        name: name
        for name in (*string_columns, LOAD_TIME_COLUMN, "match_src_id", "team_id")
    }
    column_mapping = {**leading_columns, "event_src_id": "event_sk", **_EVENT_VALUES}
    return events.select(*named_exprs(**column_mapping))


def _with_surrogate_keys(events: DataFrame, *context_columns: str) -> DataFrame:
    primary_key, *foreign_keys = (
        surrogate_key(*ids).alias(name) for name, ids in _EVENT_KEYS.items()
    )
    return events.select(
        primary_key, "event_src_id", *foreign_keys, *_EVENT_VALUES, *context_columns
    )
