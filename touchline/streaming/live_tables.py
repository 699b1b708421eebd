"""Streaming jobs that incrementally maintain derived tables from feeds with corrections.

A correction can move a match to another season or annul a goal, which a streaming aggregation
cannot retract. Each stream therefore stores the latest version of every row and, after each
micro-batch, recomputes only the affected groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.clock import time_literal
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import (
    SEASON_FIRST_EDITION_KEY,
    IS_GOAL,
    IS_RED_CARD,
    IS_YELLOW_CARD,
)
from touchline.gold.standings import SCORE_COLUMNS, standings
from touchline.operators import merging
from touchline.sources.inputs import read_table
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Table, Warehouse
from touchline.streaming.runtime import Inbox, backfill, catch_up


@dataclass(frozen=True)
class LiveTable:
    """A table derived from the latest version of each feed row and refreshed per ``group``."""

    name: str
    feed: str
    key: str
    columns: Sequence[str]
    group: Sequence[str]
    derive: merging.Transform

    def start(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Load an initial snapshot, or upsert its changed rows. Feed updates take precedence."""
        snapshot = df.selectExpr(
            *self.columns, f"{time_literal(None)} AS ingestion_date"
        )
        versions_table, _ = self._tables(warehouse)
        if versions_table.exists():
            self._apply(
                warehouse, materialize(snapshot.subtract(versions_table.read()))
            )
        else:
            self._store(warehouse, snapshot)

    def follow(self, warehouse: Warehouse, inbox: Inbox) -> None:
        """Process all available updates in the inbox, then stop. Call again to resume."""
        feed = inbox.stream(warehouse, self.name, self.feed)
        updates = feed.select(*self.columns, "ingestion_date")
        catch_up(
            warehouse,
            self.name,
            updates,
            lambda batch_df, _: self._apply(warehouse, batch_df),
        )

    def backfilled(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Backfill the table from all feed rows in ``source`` and return its contents."""
        backfill(warehouse.spark, partial(self.follow, warehouse), source, self.feed)
        return warehouse.read(self.name)

    def _tables(self, warehouse: Warehouse) -> tuple[Table, Table]:
        return warehouse.table(f"{self.name}_versions"), warehouse.table(self.name)

    def _store(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Initialize both tables, writing the versions table last so that it marks completion."""
        versions_table, derived_table = self._tables(warehouse)
        derived_table.replace_clustered(self.derive(df), self.group)
        versions_table.replace_clustered(df, [*self.group, self.key])

    def _apply(self, warehouse: Warehouse, updates: DataFrame) -> None:
        versions_table, derived_table = self._tables(warehouse)
        latest_updates = merging.latest_versions(updates, self.key)
        if not versions_table.exists():
            self._store(warehouse, latest_updates)
            return
        with versions_table.exclusive():
            changes = materialize(
                merging.drop_stale_rows(
                    latest_updates, versions_table.read(), self.key, "ingestion_date"
                )
            )
            merging.upsert_and_refresh(
                versions_table,
                changes,
                self.key,
                derived_table,
                self.group,
                self.derive,
            )


def scoreboard(events: DataFrame) -> DataFrame:
    """Aggregate goals, cards and the latest minute per match and team from deduplicated events."""
    by_match_team = events.where(all_not_null("match_src_id", "team_id")).groupBy(
        "match_src_id", "team_id"
    )
    return by_match_team.agg(
        *named_exprs(
            event_count="count(*)",
            goals=f"count_if({IS_GOAL})",
            yellow_cards=f"count_if({IS_YELLOW_CARD})",
            red_cards=f"count_if({IS_RED_CARD})",
            last_minute="max(match_minute_abs)",
        )
    )


LIVE_STANDINGS = LiveTable(
    name="live_standings",
    feed="match_updates",
    key="match_id",
    columns=SCORE_COLUMNS,
    group=SEASON_FIRST_EDITION_KEY,
    derive=standings,
)
LIVE_SCORES = LiveTable(
    name="live_scores",
    feed="event_updates",
    key="event_sk",
    columns=(
        "event_sk",
        "match_src_id",
        "team_id",
        "event_type",
        "event_detail",
        "match_minute_abs",
    ),
    group=("match_src_id", "team_id"),
    derive=scoreboard,
)


def stream_league_table(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Initialize from silver matches, stream results and corrections, and return the standings."""
    store = Warehouse(spark, warehouse)
    LIVE_STANDINGS.start(store, read_table(spark, source, "silver_matches"))
    return LIVE_STANDINGS.backfilled(store, source)


def stream_live_scores(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Stream event updates into a scoreboard that reflects corrections and annulled goals."""
    return LIVE_SCORES.backfilled(Warehouse(spark, warehouse), source)
