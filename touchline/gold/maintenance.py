"""Merge maintenance jobs: change detection, skipped-record audits and table compaction."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchline.errors import RowLossError
from touchline.functions.clock import time_literal
from touchline.functions.expressions import (
    all_not_null,
    named_exprs,
    concat_matching_names,
)
from touchline.functions.football import SEASON_FIRST_EDITION_KEY, EDITION_KEY
from touchline.functions.keys import legacy_composite_key, row_hash, surrogate_key
from touchline.gold.standings import SCORE_COLUMNS, standings
from touchline.operators.joins import lookup_join, lookup_join_small_left
from touchline.operators.layout import compute_file_stats, repartition_by_z_order
from touchline.operators.merging import (
    ROWS_PER_FILE,
    high_water_mark,
    latest_versions,
    filter_new_or_changed,
    upsert_and_refresh,
)
from touchline.session import run_concurrently
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.schemas import EVENT_FIELDS
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Table, Warehouse

# Four ranges for each of two clustering columns. Data skipping is ineffective with fewer files.
MIN_FILES = 16


def classify_match_changes(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each incoming match as insert, update or unchanged, and list its changed columns."""
    compare_columns = [
        name for name in matches.columns if name not in ("match_id", "ingestion_date")
    ]
    distinct_updates = updates.where(all_not_null("match_id")).distinct()
    version_counts = distinct_updates.groupBy("match_id").agg(
        *named_exprs(versions="count(*)")
    )
    existing_df = matches.selectExpr("match_id", "struct(*) AS stored")
    latest_updates = latest_versions(updates, "match_id").join(
        version_counts, "match_id"
    )
    joined_df = lookup_join_small_left(latest_updates, existing_df, "match_id")
    changed_columns_expr = concat_matching_names(
        {name: f"NOT {name} <=> stored.{name}" for name in compare_columns}
    )
    diff_df = joined_df.withColumn(
        "changed_columns", expr(f"if(stored IS NULL, '', {changed_columns_expr})")
    )
    return diff_df.selectExpr(
        "match_id",
        """CASE WHEN stored IS NULL THEN 'insert'
                WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS change_type""",
        "changed_columns",
        "versions",
        "coalesce(ingestion_date < stored.ingestion_date, false) AS is_stale",
    )


def find_skipped_events(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the event updates a high-water-mark load skips, with the reason and effect of each."""
    watermark = time_literal(high_water_mark(events, "ingestion_date"))
    content_hash = row_hash(*EVENT_FIELDS)
    incoming_df = updates.select(
        "event_sk", "ingestion_date", content_hash.alias("offered")
    )
    skipped_df = latest_versions(incoming_df, "event_sk").where(
        f"(ingestion_date > {watermark}) IS NOT TRUE"
    )
    event_hashes = events.select("event_sk", content_hash.alias("stored"))
    existing_df = lookup_join(
        event_hashes, skipped_df.select("event_sk"), "event_sk", "inner"
    ).distinct()
    return lookup_join(skipped_df, existing_df, "event_sk").selectExpr(
        "event_sk",
        "ingestion_date",
        f"{watermark} AS high_water_mark",
        f"""CASE WHEN ingestion_date IS NULL THEN 'undated'
                 WHEN ingestion_date = {watermark} THEN 'equal' ELSE 'late' END AS reason""",
        """CASE WHEN stored IS NULL THEN 'missing'
                WHEN stored = offered THEN 'same' ELSE 'differs' END AS effect""",
    )


def build_tournament_key_map(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Map legacy keys to current surrogate keys for every tournament edition that has matches."""
    match_counts = matches.groupBy(*EDITION_KEY).agg(
        *named_exprs(match_count="count(*)")
    )
    editions = match_counts.withColumns(
        {
            "legacy_sk": legacy_composite_key(*EDITION_KEY),
            "current_sk": surrogate_key(*EDITION_KEY),
        }
    )
    legacy_key_counts = editions.groupBy("legacy_sk").agg(
        *named_exprs(owners="count(*)")
    )
    dimension_keys = tournaments.select(
        surrogate_key("tournament_id", "season_year").alias("current_sk"),
        *named_exprs(is_member="true"),
    )
    joined_df = lookup_join(
        lookup_join(editions, legacy_key_counts, "legacy_sk"),
        dimension_keys.distinct(),
        "current_sk",
    )
    return joined_df.selectExpr(
        *EDITION_KEY,
        "legacy_sk",
        "current_sk",
        "match_count",
        "(owners > 1) IS TRUE AS legacy_is_shared",
        "is_member IS TRUE AS in_dimension",
    )


def compare_standings(
    before: DataFrame, after: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return each team's before and after points and position for the given editions."""
    team_key = [*EDITION_KEY, "team_id"]
    pivot_exprs = {
        f"{metric}_{version}": f"max(if(version = '{version}', {column}, NULL))"
        for metric, column in (
            ("points", "total_points"),
            ("position", "championship_position"),
        )
        for version in ("before", "after")
    }
    combined_df = before.selectExpr("*", "'before' AS version").union(
        after.selectExpr("*", "'after'")
    )
    affected_df = lookup_join(
        combined_df, editions, EDITION_KEY, "semi", match_nulls=True
    )
    return affected_df.groupBy(*team_key).agg(*named_exprs(**pivot_exprs))


def rewrite_clustered(
    table: Table, df: DataFrame, columns: list[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite a table with evenly sized, Z-ordered files, checking the row count before commit."""
    expected_count = df.count()

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual_count := written_df.count()) != expected_count:
            raise RowLossError(
                f"{table.name}: wrote {actual_count} of {expected_count} rows"
            )

    num_files = max(ceil(expected_count / rows_per_file), MIN_FILES)
    return table.replace(
        repartition_by_z_order(df, columns, num_files), check=validate_row_count
    )


def fact_matches_version_diff(spark: SparkSession, source: str) -> DataFrame:
    """List what merging the match updates would insert and which columns it would change."""
    return classify_match_changes(
        *read_tables(spark, source, "silver_matches", "match_updates")
    )


def watermark_skipped_events(spark: SparkSession, source: str) -> DataFrame:
    """List events the incremental load skips: undated, or at or before the high-water mark."""
    return find_skipped_events(
        *read_tables(spark, source, "silver_events", "event_updates")
    )


def tournament_key_migration(spark: SparkSession, source: str) -> DataFrame:
    """Map the faulty legacy tournament keys to current keys, flagging collisions and orphans."""
    return build_tournament_key_map(
        *read_tables(spark, source, "silver_matches", "silver_tournaments")
    )


def league_table_incremental_refresh(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert match updates, recompute only the affected standings, and compare before and after."""
    store = Warehouse(spark, warehouse)
    scores_table = store.table("standings/scores")
    standings_table = store.table("standings/table")
    matches, updates = (
        df.select(*SCORE_COLUMNS, "ingestion_date")
        for df in read_tables(spark, source, "silver_matches", "match_updates")
    )
    if scores_table.exists() and standings_table.exists():
        changed_matches = materialize(
            filter_new_or_changed(
                matches, scores_table.read(), "match_id", "ingestion_date"
            )
        )
        upsert_and_refresh(
            scores_table,
            changed_matches,
            "match_id",
            standings_table,
            EDITION_KEY,
            standings,
        )
    else:
        run_concurrently(
            spark,
            [
                lambda: scores_table.replace_clustered(
                    matches, [*SEASON_FIRST_EDITION_KEY, "match_id"]
                ),
                lambda: standings_table.replace_clustered(
                    standings(matches), [*SEASON_FIRST_EDITION_KEY, "team_id"]
                ),
            ],
        )
    previous_standings = standings_table.read()
    latest_updates = materialize(latest_versions(updates, "match_id"))
    affected_editions = upsert_and_refresh(
        scores_table,
        latest_updates,
        "match_id",
        standings_table,
        EDITION_KEY,
        standings,
    )
    return compare_standings(
        previous_standings, standings_table.read(), affected_editions
    )


def matches_clustered_rewrite(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compact the matches table, clustering by id and season, and return per-season totals.

    Per-file row counts and min/max statistics are written to ``file_ranges/silver_matches``.
    """
    store = Warehouse(spark, warehouse)
    columns = ["match_id", "match_season_year"]
    matches = read_table(spark, source, "silver_matches")
    compacted_df = rewrite_clustered(store.table("silver_matches"), matches, columns)
    store.table("file_ranges/silver_matches").replace(
        compute_file_stats(compacted_df, columns)
    )
    return compacted_df.groupBy("match_season_year").agg(
        *named_exprs(
            match_count="count(*)",
            finished_count="count_if(is_finished)",
            min_match_id="min(match_id)",
            max_match_id="max(match_id)",
            total_goals="sum(coalesce(home_team_goals, 0L) + coalesce(away_team_goals, 0L))",
            last_match_date="max(match_date)",
        )
    )
