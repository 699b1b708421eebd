"""Streaming job that joins events to matches, regardless of which side arrives first.

Spark's stream-stream join needs a watermark to evict state and drops rows that arrive behind it,
but this feed can be months late. Join state is therefore stored in tables clustered by ingestion
day, and each micro-batch reads only the days within ``MAX_WAIT_DAYS`` of its own rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.operators.layout import clustered
from touchline.operators.merging import replace_groups
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import MicroBatch, Warehouse
from touchline.streaming.runtime import Inbox, backfill, catch_up, near_days

PAIRS_TABLE = "event_match_pairs"
MAX_WAIT_DAYS = 7
MAX_WAIT_INTERVAL = f"INTERVAL {24 * MAX_WAIT_DAYS} HOURS"

_EVENT_COLUMNS = ("event_sk", "match_src_id", "event_type", "ingestion_date")
_MATCH_COLUMNS = ("match_id", "match_date", "match_season_year", "ingestion_date")
_MATCH_JOIN_KEYS = {"match_src_id": "match_id"}


def join_events_to_matches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each event to its match if they were ingested at most ``MAX_WAIT_INTERVAL`` apart."""
    match_lookup = matches.withColumnRenamed("ingestion_date", "match_loaded").drop(
        "day"
    )
    return (
        lookup_join(events, match_lookup, _MATCH_JOIN_KEYS, "inner")
        .where(
            f"ingestion_date BETWEEN match_loaded - {MAX_WAIT_INTERVAL} AND match_loaded + {MAX_WAIT_INTERVAL}"
        )
        .selectExpr(
            "event_sk",
            "match_src_id AS match_id",
            "event_type",
            "match_date",
            "match_season_year",
            "ingestion_date < match_loaded AS event_came_first",
            "day",
        )
    )


def follow_pairs(warehouse: Warehouse, event_inbox: Inbox, match_inbox: Inbox) -> None:
    """Join available data from both inboxes, append the pairs, then stop. Call again to resume."""
    events, matches = run_concurrently(
        warehouse.spark,
        [
            lambda: event_inbox.stream(warehouse, PAIRS_TABLE, "silver_events").select(
                *_EVENT_COLUMNS
            ),
            lambda: match_inbox.stream(warehouse, PAIRS_TABLE, "silver_matches").select(
                *_MATCH_COLUMNS
            ),
        ],
    )
    combined_stream = union_all([events, matches]).where(all_not_null("ingestion_date"))
    arrivals = combined_stream.selectExpr("*", "date(ingestion_date) AS day")
    catch_up(warehouse, PAIRS_TABLE, arrivals, partial(_join_batch, warehouse))


def _join_batch(warehouse: Warehouse, arrivals: DataFrame, batch: MicroBatch) -> None:
    """Join one micro-batch against the stored state and buffer its unmatched events.

    Pending events are removed only after their pairs are committed, so a retry loses no data.
    """
    pairs_table, matches_table, pending_table = map(
        warehouse.table, (PAIRS_TABLE, "pairing/matches", "pairing/waiting")
    )
    new_events = arrivals.where(all_not_null("match_src_id")).select(
        *_EVENT_COLUMNS, "day"
    )
    new_matches = arrivals.where(all_not_null("match_id")).select(
        *_MATCH_COLUMNS, "day"
    )
    by_day = arrivals.groupBy("day", *named_exprs(is_match="match_id IS NOT NULL"))
    daily_counts, _ = run_concurrently(
        warehouse.spark,
        [
            by_day.agg(*named_exprs(size="count(*)")).collect,
            partial(
                matches_table.append, clustered(new_matches, ["day", "match_id"]), batch
            ),
        ],
    )
    event_window_filter = near_days(
        "day", [row.day for row in daily_counts if not row.is_match], MAX_WAIT_DAYS
    )
    match_window_filter = near_days(
        "day", [row.day for row in daily_counts if row.is_match], MAX_WAIT_DAYS
    )

    candidate_matches = matches_table.read().where(event_window_filter)
    resolved_events = None
    new_pairs = join_events_to_matches(new_events, candidate_matches)
    new_event_count = sum(row.size for row in daily_counts if not row.is_match)
    resolved_count = 0
    if pending_table.exists():
        candidate_events = pending_table.read().where(match_window_filter)
        resolved_events = materialize(
            lookup_join(
                candidate_events,
                new_matches.select("match_id"),
                _MATCH_JOIN_KEYS,
                "semi",
            )
        )
        new_pairs = new_pairs.union(
            join_events_to_matches(resolved_events, new_matches)
        )
        resolved_count = resolved_events.count()
    if pairs_table.exists():
        existing_pairs = pairs_table.read().where(
            f"{event_window_filter} OR {match_window_filter}"
        )
        new_pairs = lookup_join(
            new_pairs, existing_pairs.select("event_sk"), "event_sk", "anti"
        )
    unmatched_events = lookup_join(
        new_events, candidate_matches.select("match_id"), _MATCH_JOIN_KEYS, "anti"
    )
    deduplicate_and_cluster = partial(
        clustered, columns=["day", "event_sk"], distinct=True
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                pairs_table.append,
                deduplicate_and_cluster(
                    new_pairs, row_count=new_event_count + resolved_count
                ),
                batch,
            ),
            partial(
                pending_table.append,
                deduplicate_and_cluster(unmatched_events, row_count=new_event_count),
                batch,
            ),
        ],
    )
    if resolved_count:
        replace_groups(
            pending_table,
            resolved_events.select("event_sk"),
            resolved_events.where("false"),
            match_window_filter,
        )


def stream_event_match_join(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Stream events and matches, and join those ingested at most seven days apart."""
    store = Warehouse(spark, warehouse)
    backfill(
        spark, partial(follow_pairs, store), source, "silver_events", "silver_matches"
    )
    return store.read(PAIRS_TABLE).drop("day")
