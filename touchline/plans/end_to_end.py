"""End-to-end pipelines from landing files to gold. Each layer reads the persisted upstream layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.clock import time_literal
from touchline.functions.expressions import all_not_null
from touchline.gold import facts
from touchline.gold.standings import standings
from touchline.gold.star import (
    MODELS,
    StarSchema,
    compute_table_fingerprint,
    with_gold_timestamp,
)
from touchline.layers import bronze, silver
from touchline.operators import merging
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.plans.gold_runs import in_dependency_order, update_star
from touchline.plans.runs import next_run
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.landing import filter_by_feeds
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

REPLAY_CUTOFFS = (datetime(2024, 9, 20), datetime(2024, 10, 10))


def build_platform(
    warehouse: Warehouse, files_df: DataFrame, full_refresh: bool = False
) -> StarSchema:
    """Ingest new files, rebuild the silver layer, then update and test the star schema.

    Fact tables are merged, or rebuilt if ``full_refresh`` is set. A silver row's ingestion time is
    its file's delivery time. After an interruption, the next call resumes at the first unfinished step.
    """

    def build_silver_table(name: str) -> None:
        bronze_df = bronze.get_bronze_table(
            warehouse, silver.SILVER_TABLES[name][0]
        ).read()
        _clean_and_publish(
            warehouse,
            name,
            bronze_df.withColumn("ingestion_date", bronze_df.delivered_at),
        )

    def rebuild_and_test(name: str) -> None:
        star.rebuild(name)
        star.test(name)

    with next_run(warehouse, "platform" if full_refresh else "increment") as run:
        run.do({"bronze": partial(bronze.load_files, warehouse, files_df)})
        run.do(
            {name: partial(build_silver_table, name) for name in silver.SILVER_TABLES}
        )
        star = StarSchema(
            warehouse, {name: warehouse.read(name) for name in silver.SILVER_TABLES}
        )
        if full_refresh:
            in_dependency_order(run, rebuild_and_test)
        else:
            update_star(run, star)
    return star


def incremental_run(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Run ``build_platform`` and return each gold table's fingerprint and loaded row count.

    ``stale_events`` counts the events whose date or season a full refresh would change.
    """
    fact_table = warehouse.table("fact_events")
    watermark = merging.INITIAL_WATERMARK
    if fact_table.exists():
        watermark = merging.high_water_mark(fact_table.read(), facts.LOAD_TIME_COLUMN)
    star = build_platform(warehouse, files_df)
    events_df = star.silver["silver_events"]
    context_columns = ("event_src_id", *facts.MATCH_CONTEXT_COLUMNS)
    refreshed_df = facts.build_event_fact_rows(
        events_df, star.read("fact_matches")
    ).select(*context_columns)
    stale_count = (
        star.read("fact_events").select(*context_columns).subtract(refreshed_df).count()
    )
    merged_counts = {
        "fact_matches": star.silver["silver_matches"].count(),
        "fact_events": merging.filter_after_watermark(
            events_df, "ingestion_date", watermark
        ).count(),
    }
    return union_all(
        compute_table_fingerprint(
            name,
            star.read(name),
            rows_loaded=(
                f"{merged_counts[name]}L" if name in merged_counts else "count(*)"
            ),
            stale_events=f"{stale_count}L" if name == "fact_events" else "bigint(NULL)",
        )
        for name in MODELS
    )


def publish_standings(
    warehouse: Warehouse, files_df: DataFrame, historical_df: DataFrame
) -> DataFrame:
    """Ingest new match files and raw records with an unseen ``record_id``, then publish standings.

    Standings are keyed by source ids, so this pipeline's match fact retains them and is stored under
    ``by_source_id/``, separate from the star schema. The next call resumes an interrupted run.
    """
    bronze_table = bronze.get_bronze_table(warehouse, "matches")
    fact_table, standings_table = map(
        warehouse.table, ("by_source_id/fact_matches", "by_source_id/standings")
    )

    def load_bronze() -> None:
        with bronze_table.exclusive():
            records_df = historical_df
            if bronze_table.exists() and "record_id" in bronze_table.read().columns:
                existing_ids_df = (
                    bronze_table.read()
                    .where(all_not_null("record_id"))
                    .select("record_id")
                )
                records_df = lookup_join(
                    records_df, existing_ids_df, "record_id", "anti"
                )
            bronze_table.append(
                records_df.selectExpr("*", f"{time_literal(None)} AS delivered_at")
            )
        bronze.load_files(warehouse, filter_by_feeds(files_df, "matches"), ["matches"])

    def upsert_match_fact() -> None:
        matches_df = warehouse.read("silver_matches")
        source_id_columns = ("tournament_id", "home_team_id", "away_team_id")
        fact_df = with_gold_timestamp(facts.match_fact(matches_df, source_id_columns))
        if fact_table.exists():
            merging.upsert(fact_table, fact_df, "match_src_id")
        else:
            fact_table.replace_clustered(fact_df, facts.MATCH_CLUSTER_COLUMNS)

    with next_run(warehouse, "standings") as run:
        run.do({"bronze": load_bronze})
        run.do(
            {
                "silver_matches": lambda: _clean_and_publish(
                    warehouse, "silver_matches", bronze_table.read()
                )
            }
        )
        run.do({"fact_matches": upsert_match_fact})
        run.do(
            {"standings": lambda: standings_table.replace(standings(fact_table.read()))}
        )
    return standings_table.read()


def _clean_and_publish(warehouse: Warehouse, name: str, bronze_df: DataFrame) -> None:
    _, clean = silver.SILVER_TABLES[name]
    silver.publish(warehouse, name, clean(bronze_df))


def files_to_star_schema(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build every layer from the landing files alone and return the gold tables' checksums."""
    files_df = read_table(spark, source, "landing_files")
    return build_platform(
        Warehouse(spark, warehouse), files_df, full_refresh=True
    ).fingerprints()


def files_incremental_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Replay file deliveries as incremental runs and summarize the gold tables after each.

    Runs once per cutoff on the files delivered before it, then once more on all files.
    """
    target_warehouse = Warehouse(spark, warehouse)
    files_df = read_table(spark, source, "landing_files")
    snapshot_dfs = [
        files_df.where(f"delivered_at < {time_literal(cutoff)}") for cutoff in cutoffs
    ]
    return union_all(
        materialize(
            incremental_run(target_warehouse, snapshot_df).selectExpr(
                f"{run_number} AS run_no", "*"
            )
        )
        for run_number, snapshot_df in enumerate([*snapshot_dfs, files_df], 1)
    )


def files_to_league_table(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Append the landed match files to the existing bronze matches and publish the standings."""
    files_df, historical_df = read_tables(
        spark, source, "landing_files", "bronze_matches"
    )
    return publish_standings(Warehouse(spark, warehouse), files_df, historical_df)
