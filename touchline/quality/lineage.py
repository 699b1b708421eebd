"""Audits of table freshness and record lineage between layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.clock import seconds_between
from touchline.functions.expressions import named_exprs
from touchline.layers.silver import SILVER_TABLES, CleaningResult
from touchline.operators.frames import create_small_dataframe, union_all
from touchline.quality.declared import LOAD_INTERVAL_HOURS
from touchline.quality.rules import ERROR, PASS, WARN
from touchline.sources.inputs import read_tables_by_name, read_table

# One missed load is a warning; this many missed loads is an error.
MISSED_LOADS_FOR_ERROR = 3


def compute_freshness(
    tables: Mapping[str, DataFrame], interval_hours: Mapping[str, int]
) -> DataFrame:
    """Return each table's latest load time and its lag behind the latest load across all tables."""
    load_times_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "ingestion_date")
        for name, df in tables.items()
    )
    loads_df = load_times_df.groupBy("table_name", "ingestion_date").agg(
        *named_exprs(loaded="count(*)")
    )
    intervals_df = create_small_dataframe(
        loads_df.sparkSession,
        [(name, 0, interval_hours[name]) for name in tables],
        "table_name string, loaded bigint, interval_hours int",
    )
    load_stats_df = (
        union_all([loads_df, intervals_df])
        .groupBy("table_name")
        .agg(
            *named_exprs(
                row_count="sum(loaded)",
                undated_rows="sum(if(ingestion_date IS NULL, loaded, 0))",
                load_count="count(ingestion_date)",
                latest_load="max(ingestion_date)",
                latest_load_rows="coalesce(max_by(loaded, ingestion_date), 0)",
                interval_hours="max(interval_hours)",
            )
        )
    )
    # The unpartitioned window is safe because there is only one row per table.
    lag_seconds_sql = seconds_between("latest_load", "max(latest_load) OVER ()")
    return load_stats_df.selectExpr(
        "*", f"double({lag_seconds_sql}) / 3600 AS hours_behind"
    ).selectExpr(
        "*",
        f"""CASE WHEN hours_behind <= interval_hours THEN '{PASS}'
                 WHEN hours_behind <= interval_hours * {MISSED_LOADS_FOR_ERROR} THEN '{WARN}'
                 ELSE '{ERROR}' END AS status""",
    )


def count_record_outcomes(cleaning_result: CleaningResult) -> DataFrame:
    """Count rejected, superseded and kept records per source file."""
    accepted_df = cleaning_result.accepted.selectExpr("source_file", "true AS is_kept")
    return (
        union_all([cleaning_result.offered, accepted_df])
        .groupBy("source_file")
        .agg(
            *named_exprs(
                records="count(is_usable)",
                rejected="count_if(NOT is_usable)",
                superseded="count_if(is_usable) - count(is_kept)",
                kept="count(is_kept)",
            )
        )
    )


def source_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Report each silver table's high-water mark and flag stale feeds."""
    return compute_freshness(
        read_tables_by_name(spark, source, *LOAD_INTERVAL_HOURS), LOAD_INTERVAL_HOURS
    )


def silver_record_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile match, player and event record counts from bronze to silver per source file."""

    def count_table_outcomes(name: str) -> DataFrame:
        feed, clean_fn = SILVER_TABLES[name]
        cleaning_result = clean_fn(read_table(spark, source, f"bronze_{feed}"))
        return count_record_outcomes(cleaning_result).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    return union_all(
        map(count_table_outcomes, ("silver_matches", "silver_players", "silver_events"))
    )
