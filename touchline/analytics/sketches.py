"""Approximate aggregations that use mergeable sketches to avoid a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.events import distinct_events, with_match_columns
from touchline.functions.clock import seconds_between
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import is_identified
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.warehouse import Warehouse

# A theta sketch keeps the 2**14 smallest hashes: exact below that cardinality, 0.8% standard error
# above. Unlike a HyperLogLog estimate, its result does not depend on row order.
THETA_BITS = 14

HEAVY_HITTER_MIN_SHARE = 0.0025
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
MAX_TRACKED_VALUES = 10_000
_MERGE_FAN_IN = 256

# The relative rank error of each quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000


def player_sketches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Build a row count and a theta sketch of player ids per club and season.

    Sketches from later loads can be appended, since they are merged at estimation time.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    hashed_players = events.where(is_identified()).selectExpr(
        "match_src_id AS match_id", "team_id", "xxhash64(player_id) AS player"
    )
    return (
        with_match_columns(hashed_players, matches, "match_season_year", how="left")
        .groupBy("team_id", "match_season_year")
        .agg(
            *named_exprs(
                row_count="count(*)", players=f"theta_sketch_agg(player, {THETA_BITS})"
            )
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct player counts per club, per season and overall."""
    grouped = sketches.groupingSets(
        [["team_id"], ["match_season_year"], []], "team_id", "match_season_year"
    )
    return grouped.agg(
        *named_exprs(
            grain="elt(int(grouping_id()), 'team', 'season', 'total')",
            row_count="sum(row_count)",
            approx_players=f"theta_sketch_estimate(theta_union_agg(players, {THETA_BITS}))",
        )
    ).select("grain", "team_id", "match_season_year", "row_count", "approx_players")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find values estimated to occur in at least ``min_share`` of all rows, in a single scan.

    At most 1 / min_share values can qualify, which bounds the top-k size for each sketch. Sketches
    are merged in two stages, so no task has to merge one from every input partition.
    """
    partial_sketches = df.groupBy(
        *named_exprs(part=f"spark_partition_id() % {_MERGE_FAN_IN}")
    ).agg(
        *named_exprs(
            total_rows="count(*)",
            **{
                c: f"approx_top_k_accumulate(string({c}), {MAX_TRACKED_VALUES})"
                for c in columns
            },
        )
    )
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    merged_sketches = (
        partial_sketches.selectExpr(
            "total_rows",
            f"stack({len(columns)}, {stack_args}) AS (column_name, sketch)",
        )
        .groupBy("column_name")
        .agg(
            *named_exprs(
                total_rows="sum(total_rows)",
                sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})",
            )
        )
    )
    top_values = merged_sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)})) AS (key_value, approx_rows)",
        "total_rows",
    )
    return top_values.where(
        f"key_value IS NOT NULL AND approx_rows >= {min_share} * total_rows"
    )


def estimate_ingestion_lag_quantiles(
    events: DataFrame, matches: DataFrame
) -> DataFrame:
    """Estimate per-season quantiles of the lag from kick-off to event ingestion, in hours."""
    ingested_events = distinct_events(
        events.where(all_not_null("ingestion_date")), "ingestion_date"
    )
    dated_matches = matches.where(all_not_null("match_date"))
    enriched_events = with_match_columns(
        ingested_events, dated_matches, "match_date", "match_season_year"
    )
    lag_hours_sql = f"double({seconds_between('match_date', 'ingestion_date')}) / 3600"
    summary = enriched_events.groupBy("match_season_year").agg(
        *named_exprs(
            event_count="count(*)",
            quantiles=f"percentile_approx({lag_hours_sql}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            max_hours=f"max({lag_hours_sql})",
        )
    )
    return summary.selectExpr(
        "match_season_year",
        "event_count",
        "quantiles[0] AS p50_hours",
        "quantiles[1] AS p90_hours",
        "quantiles[2] AS p99_hours",
        "max_hours",
    )


def approx_distinct_players(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store player sketches per club and season, and estimate distinct players from them."""
    sketches = player_sketches(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )
    return estimate_distinct_players(
        Warehouse(spark, warehouse).table("player_sketches").replace(sketches)
    )


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find hot keys, such as placeholders, among the club, player and match ids in events."""
    events = read_table(spark, source, "silver_events")
    return find_heavy_hitters(events, ["team_id", "player_id", "match_src_id"])


def approx_ingestion_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate ingestion lag to assess what a high-water mark or lateness threshold would drop."""
    return estimate_ingestion_lag_quantiles(
        *read_tables(spark, source, "silver_events", "silver_matches")
    )
