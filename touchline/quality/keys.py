"""Key and required-column audits that trace a failed test back to its source rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.cleaning import is_digits
from touchline.functions.expressions import (
    all_not_null,
    decode_label,
    named_exprs,
    concat_matching_names,
)
from touchline.functions.keys import serialize_key, row_hash
from touchline.gold.dimensions import get_numeric_player_mentions
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.operators.layout import repartition_by_size
from touchline.quality.declared import (
    ACCEPTED_SEASONS,
    BUSINESS_KEYS,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
)
from touchline.quality.rules import failing_values
from touchline.session import run_concurrently
from touchline.sources.inputs import (
    read_tables_by_name,
    read_silver,
    read_table,
    read_tables,
)
from touchline.sources.warehouse import Warehouse


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each table's duplicate keys with their row count and number of distinct row versions."""
    hashes_df = union_all(
        df.select(
            *named_exprs(table_no=str(table_no)),
            serialize_key(*keys[name]).alias("key_value"),
            row_hash(*df.columns).alias("digest"),
        )
        for table_no, (name, df) in enumerate(tables.items())
    )
    return (
        repartition_by_size(
            hashes_df.where(all_not_null("key_value")),
            ["table_no", "key_value"],
            hashes_df.count(),
        )
        .groupBy("table_no", "key_value")
        .agg(*named_exprs(row_count="count(*)", version_count="count(DISTINCT digest)"))
        .where("row_count > 1")
        .selectExpr(
            f"{decode_label('table_no', tables)} AS table_name", "* EXCEPT (table_no)"
        )
    )


def find_orphan_keys(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values in matches and events that have no parent row."""
    inferred_ids_df = get_numeric_player_mentions(
        silver_tables["silver_events"]
    ).select("player_id")
    registered_ids_df = silver_tables["silver_players"].select("player_id")
    tables = {
        **silver_tables,
        "known_players": registered_ids_df.union(inferred_ids_df),
    }
    return failing_values(FOREIGN_KEYS, tables.get).select(
        *named_exprs(
            table_name=decode_label("rule_no", (rule.table for rule in FOREIGN_KEYS)),
            column_name=decode_label("rule_no", (rule.column for rule in FOREIGN_KEYS)),
            missing_value="value",
            row_count="failures",
            severity=decode_label("rule_no", (rule.severity for rule in FOREIGN_KEYS)),
        )
    )


def find_out_of_range_seasons(
    matches_df: DataFrame,
    events_df: DataFrame,
    accepted_seasons: range = ACCEPTED_SEASONS,
) -> DataFrame:
    """Return seasons outside the accepted range with their match and event counts."""
    out_of_range_df = matches_df.where(
        f"match_season_year NOT BETWEEN {accepted_seasons[0]} AND {accepted_seasons[-1]}"
    )
    match_seasons_df = out_of_range_df.select("match_id", "match_season_year")
    event_counts_df = (
        lookup_join(events_df, match_seasons_df, {"match_src_id": "match_id"}, "inner")
        .groupBy("match_season_year")
        .agg(*named_exprs(event_count="count(DISTINCT event_sk)"))
    )
    season_totals_df = out_of_range_df.groupBy("match_season_year").agg(
        *named_exprs(
            match_count="count(*)",
            tournament_count="count(DISTINCT tournament_id)",
            first_match_date="min(match_date)",
            last_match_date="max(match_date)",
        )
    )
    return season_totals_df.join(
        event_counts_df, "match_season_year", "left"
    ).selectExpr(
        "match_season_year",
        "match_count",
        "tournament_count",
        "coalesce(event_count, 0) AS event_count",
        "first_match_date",
        "last_match_date",
    )


def find_unregistered_players(events_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return player and assist IDs missing from the players table, with how each is handled."""
    mentions_df = events_df.selectExpr(
        "event_sk",
        "match_src_id",
        """stack(2, false, player_id, player_name, true, assist_player_id, assist_player_name)
           AS (is_assist, player_id, player_name)""",
    ).where(all_not_null("player_id"))
    unregistered_df = lookup_join(
        mentions_df, players_df.select("player_id").distinct(), "player_id", "anti"
    )
    player_totals_df = (
        unregistered_df.distinct()
        .groupBy("player_id")
        .agg(
            *named_exprs(
                player_name="max(player_name)",
                player_events="count_if(NOT is_assist)",
                assist_events="count_if(is_assist)",
                match_count="count(DISTINCT match_src_id)",
            )
        )
    )
    return player_totals_df.selectExpr(
        "*",
        f"""CASE WHEN NOT {is_digits("player_id")} THEN 'not_numeric'
                 WHEN player_events > 0 THEN 'inferred' ELSE 'assist_only' END AS status""",
    )


def dq_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate business keys, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_keys(
        read_tables_by_name(spark, source, *BUSINESS_KEYS), BUSINESS_KEYS
    )


def dq_null_violations(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List matches and events with null required columns; write the full rows to ``violations/``."""
    store = Warehouse(spark, warehouse)

    def audit_nulls(table: str) -> DataFrame:
        required_columns = REQUIRED_COLUMNS[table]
        invalid_df = read_table(spark, source, table).where(
            f"NOT ({all_not_null(*required_columns)})"
        )
        violations_df = (
            store.table(f"violations/{table}")
            .replace(invalid_df)
            .selectExpr(
                f"'{table}' AS table_name",
                f"{BUSINESS_KEYS[table][0]} AS row_id",
                concat_matching_names(
                    {column: f"{column} IS NULL" for column in required_columns}
                )
                + " AS null_columns",
                "ingestion_date",
            )
        )
        return violations_df.groupBy("table_name", "row_id", "null_columns").agg(
            *named_exprs(copies="count(*)", ingestion_date="max(ingestion_date)")
        )

    return union_all(
        run_concurrently(spark, (partial(audit_nulls, t) for t in REQUIRED_COLUMNS))
    )


def dq_orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List every match, team, stadium and player ID that has no parent row, with its row count."""
    return find_orphan_keys(read_silver(spark, source))


def dq_unaccepted_seasons(spark: SparkSession, source: str) -> DataFrame:
    """List seasons outside 2010 to 2024 with their match, tournament and event counts."""
    return find_out_of_range_seasons(
        *read_tables(spark, source, "silver_matches", "silver_events")
    )


def unregistered_players(spark: SparkSession, source: str) -> DataFrame:
    """List player IDs found only in events and flag those that get an inferred dimension member."""
    return find_unregistered_players(
        *read_tables(spark, source, "silver_events", "silver_players")
    )
