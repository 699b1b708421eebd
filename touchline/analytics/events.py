"""Helpers that deduplicate events and join them to matches for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import SIDE_SQL
from touchline.operators.joins import lookup_join
from touchline.operators.layout import repartition_by_size


def distinct_events(
    events: DataFrame, *columns: str, **derived_columns: str
) -> DataFrame:
    """Return one row per event with ``event_sk``, ``match_id`` and the requested columns.

    Rows with the same id are duplicates, so comparing only the selected columns is sufficient.
    """
    derived_exprs = (f"{sql} AS {name}" for name, sql in derived_columns.items())
    projected = events.selectExpr(
        "event_sk", "match_src_id AS match_id", *columns, *derived_exprs
    )
    return repartition_by_size(
        projected, ["event_sk"], events.count(), ranges=True
    ).distinct()


def with_match_columns(
    events: DataFrame, matches: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given match columns to events on ``match_id``."""
    return lookup_join(events, matches.select("match_id", *columns), "match_id", how)


def with_side(events: DataFrame) -> DataFrame:
    """Add ``side`` from the home and away team columns, dropping events that match neither team."""
    return events.selectExpr("*", f"{SIDE_SQL} AS side").where(all_not_null("side"))


def count_events_by_team(events: DataFrame, **conditions: str) -> DataFrame:
    """Count the distinct events meeting each condition, for every match and team with events.

    Events that meet no condition get a null id, so they are deduplicated before the shuffle.
    """
    flags = (
        f"({condition}) IS TRUE AS {name}" for name, condition in conditions.items()
    )
    flagged = events.selectExpr(
        "match_src_id AS match_id",
        "team_id",
        f"if({' OR '.join(conditions.values())}, event_sk, NULL) AS event_sk",
        *flags,
    )
    count_exprs = {name: f"count_if({name})" for name in conditions}
    return (
        flagged.distinct()
        .groupBy("match_id", "team_id")
        .agg(*named_exprs(**count_exprs))
    )
