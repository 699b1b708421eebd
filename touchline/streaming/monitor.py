"""Streaming job that monitors event feed quality over seven-day sliding windows.

Late data is never dropped and distinct counts are exact, so every event ID must be retained. IDs
are stored in a table rather than the state store, and each micro-batch reads only its own days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.operators.layout import clustered
from touchline.quality.declared import REQUIRED_COLUMNS
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import MicroBatch, Warehouse
from touchline.streaming.runtime import Inbox, backfill, catch_up, near_days

WINDOWS_TABLE = "load_monitor/windows"
WINDOW_LENGTH, WINDOW_STEP = "7 days", "1 day"

_REQUIRED_EVENT_COLUMNS = REQUIRED_COLUMNS["silver_events"]
_COUNT_COLUMNS = ("rows_received", "distinct_events", "invalid_events")


def summarize_received_events(
    receipts: DataFrame, seen_events: DataFrame | None
) -> DataFrame:
    """Count received rows per day and event, and flag events not seen before.

    ``receipts`` has the columns (day, event_sk, is_invalid).
    """
    if seen_events is not None:
        receipts = receipts.unionByName(seen_events, allowMissingColumns=True)
    # ``is_invalid`` is null for previously seen rows, so count(is_invalid) counts only new rows.
    event_summary = receipts.groupBy("day", "event_sk").agg(
        *named_exprs(
            copies="count(is_invalid)",
            is_first="count(is_invalid) = count(*)",
            is_invalid="bool_or(is_invalid)",
        )
    )
    return event_summary.where("copies > 0")


def compute_daily_increments(event_summary: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_received_events`` into daily count increments."""
    return event_summary.groupBy("day").agg(
        *named_exprs(
            rows_received="sum(copies)",
            distinct_events="count_if(is_first)",
            invalid_events="count_if(is_first AND is_invalid)",
        )
    )


def aggregate_weekly_windows(increments: DataFrame) -> DataFrame:
    """Sum daily increments over sliding weekly windows and compute the duplicate rate.

    Duplicates of an event share its ingestion time, so daily distinct counts are additive.
    """
    window = F.window(col("day").cast("timestamp_ntz"), WINDOW_LENGTH, WINDOW_STEP)
    totals = increments.groupBy(window).agg(
        *named_exprs(**{name: f"sum({name})" for name in _COUNT_COLUMNS})
    )
    return totals.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        *_COUNT_COLUMNS,
        "1 - distinct_events / rows_received AS repeat_rate",
    )


def follow_event_loads(warehouse: Warehouse, inbox: Inbox) -> None:
    """Update window metrics from all available inbox data, then stop. Call again to resume."""
    events = inbox.stream(warehouse, "event_loads", "silver_events")
    receipts = events.where(all_not_null("ingestion_date")).selectExpr(
        "date(ingestion_date) AS day",
        "event_sk",
        f"NOT ({all_not_null(*_REQUIRED_EVENT_COLUMNS)}) AS is_invalid",
    )
    catch_up(
        warehouse, "event_loads", receipts, partial(_update_batch_counts, warehouse)
    )


def _update_batch_counts(
    warehouse: Warehouse, receipts: DataFrame, batch: MicroBatch
) -> None:
    """Update the daily counts, seen event IDs and window metrics for one micro-batch.

    Counts are committed before IDs; otherwise a retry would treat its own events as duplicates.
    """
    seen_table = warehouse.table("load_monitor/seen")
    daily_table = warehouse.table("load_monitor/days")
    seen_events = None
    if seen_table.exists():
        batch_days = [row.day for row in receipts.select("day").distinct().collect()]
        seen_events = seen_table.read().where(near_days("day", batch_days))
    event_summary = materialize(summarize_received_events(receipts, seen_events))
    daily_table.append(compute_daily_increments(event_summary), batch)
    new_event_keys = clustered(
        event_summary.where("is_first").select("day", "event_sk"), ["day", "event_sk"]
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: seen_table.append(new_event_keys, batch),
            lambda: warehouse.table(WINDOWS_TABLE).replace(
                aggregate_weekly_windows(daily_table.read())
            ),
        ],
    )


def stream_load_monitor(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Stream events and return row, duplicate and invalid event metrics per seven-day window."""
    store = Warehouse(spark, warehouse)
    backfill(spark, partial(follow_event_loads, store), source, "silver_events")
    return store.read(WINDOWS_TABLE)
