"""Bronze layer: append-only ingestion of records from landing files, with values unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.functions.clock import time_literal, current_utc_literal
from touchline.functions.expressions import named_exprs
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.session import SMALL_INPUT_BYTES, run_concurrently, get_setting
from touchline.sources.inputs import read_table
from touchline.sources.landing import (
    FEEDS,
    decode_files,
    parse_feed_records,
    filter_by_feeds,
)
from touchline.sources.schemas import MATCH_FIELDS
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Table, Warehouse

MANIFEST_TABLE = "bronze_manifest"

_BYTES_PER_TASK = 32 << 20


def get_bronze_table(warehouse: Warehouse, feed: str) -> Table:
    """Return the bronze table for a feed."""
    return warehouse.table(f"bronze_{feed}")


def load_files(
    warehouse: Warehouse, files: DataFrame, feeds: Sequence[str] = FEEDS
) -> None:
    """Append records from new files to the bronze tables, then add those files to the manifest.

    The load is idempotent. The manifest is written last, so an interrupted load is retried on the
    next run, and each bronze table skips files it already contains. No record is lost or duplicated.
    """
    manifest = warehouse.table(MANIFEST_TABLE)
    tables = {feed: get_bronze_table(warehouse, feed) for feed in feeds}
    with manifest.exclusive():
        is_recent = "true"
        if manifest.exists():
            # Detect new files by path only. Filtering on their earliest delivery time lets the
            # scans of file contents and bronze tables below skip previously loaded data.
            file_listing = files.select("file_path", "delivered_at")
            new_files = lookup_join(
                file_listing, manifest.read().select("file_path"), "file_path", "anti"
            )
            min_delivered_at = new_files.selectExpr("min(delivered_at)").first()[0]
            if min_delivered_at is None and all(
                table.exists() for table in tables.values()
            ):
                return
            is_recent = f"delivered_at >= {time_literal(min_delivered_at)}"
            files = lookup_join(
                files.where(is_recent),
                new_files.select("file_path"),
                "file_path",
                "semi",
            )
        staged = _stage_files(files, feeds)
        loaded_at = current_utc_literal()
        run_concurrently(
            warehouse.spark,
            (
                partial(_append_new, table, staged, feed, is_recent, loaded_at)
                for feed, table in tables.items()
            ),
        )
        loaded_records = union_all(
            table.read().where(is_recent).select("source_file")
            for table in tables.values()
        )
        manifest.append(
            _build_manifest_rows(staged, loaded_records, feeds).withColumn(
                "loaded_at", loaded_at
            )
        )


def _stage_files(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Decode each file once into a per-feed text column, so column pruning skips other feeds."""
    return materialize(
        decode_files(files).selectExpr(
            "file_path",
            "feed",
            "delivered_at",
            "if(encoding = 'UTF-16LE', encoding, 'UTF-8') AS encoding",
            "text IS NOT NULL AS is_decodable",
            "length(content) AS bytes",
            *(f"if(feed = '{feed}', text, NULL) AS {feed}_text" for feed in feeds),
        )
    )


def _append_new(
    table: Table, staged: DataFrame, feed: str, is_recent: str, loaded_at: Column
) -> None:
    feed_files = filter_by_feeds(staged, feed).withColumnRenamed(f"{feed}_text", "text")
    threshold_bytes = get_setting(table.spark, SMALL_INPUT_BYTES)
    is_large = f"bytes > {threshold_bytes}"
    has_large_files, small_file_bytes = feed_files.selectExpr(
        f"bool_or({is_large})", f"coalesce(sum(if({is_large}, 0, bytes)), 0)"
    ).first()
    if table.exists():
        loaded_files = table.read().where(is_recent).select("source_file").distinct()
        feed_files = lookup_join(
            feed_files, loaded_files, {"file_path": "source_file"}, "anti"
        )
    small_files = feed_files.where(f"NOT {is_large}")
    if small_file_bytes > threshold_bytes:
        small_files = _repartition_by_size(small_files, small_file_bytes)
    records = parse_feed_records(small_files, feed, loaded_at)
    if has_large_files:
        records = parse_feed_records(
            feed_files.where(is_large), feed, loaded_at, spread=True
        ).union(records)
    table.append(records)


def _repartition_by_size(files: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition files across all cores, targeting a bounded partition size.

    Input splits are based on compressed size, a poor estimate of how much of one feed a task must
    parse. Balanced partitions also produce evenly sized bronze files for downstream cleaning.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        num_cores * ceil(total_bytes / _BYTES_PER_TASK / num_cores), "file_path"
    )


def _build_manifest_rows(
    staged: DataFrame, loaded_records: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    known_feeds_sql = ", ".join(f"'{feed}'" for feed in feeds)
    record_counts = loaded_records.groupBy("source_file").agg(
        *named_exprs(records="count(*)")
    )
    return lookup_join(staged, record_counts, {"file_path": "source_file"}).selectExpr(
        "file_path",
        "feed",
        "encoding",
        f"""CASE WHEN feed NOT IN ({known_feeds_sql}) THEN 'unknown_feed'
                 WHEN NOT is_decodable THEN 'undecodable'
                 WHEN records IS NULL THEN 'empty'
                 ELSE 'loaded' END AS status""",
        "coalesce(records, 0) AS record_count",
        "delivered_at",
    )


def bronze_load_all_feeds(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the files of all five feeds and return the manifest with each file's load status."""
    store = Warehouse(spark, warehouse)
    load_files(store, read_table(spark, source, "landing_files"))
    return store.read(MANIFEST_TABLE).drop("delivered_at", "loaded_at")


def bronze_load_matches_csv(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load match CSVs with mixed encodings and header drift; return their fields as strings."""
    records = _load_feed(spark, source, warehouse, "matches")
    return records.select(
        "source_file", "line_no", *MATCH_FIELDS, "is_corrupt", "raw_line"
    )


def bronze_load_players_json(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load player JSON; return one row per line, with fields prone to type drift as strings."""
    return _load_feed(spark, source, warehouse, "players").selectExpr(
        "source_file",
        "line_no",
        "payload",
        "player.id AS player_id",
        "player.name AS player_name",
        "player.birth.date AS birth_date",
        "player.height",
        "player.weight",
        "is_corrupt",
    )


def bronze_load_events_json(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load event JSON in its nested form; return it exploded to one row per raw event."""
    documents = _load_feed(spark, source, warehouse, "events")
    return documents.selectExpr(
        "*", "posexplode_outer(events) AS (place, event)"
    ).selectExpr(
        "source_file",
        "line_no",
        "coalesce(place + 1, 0) AS element_no",
        "match_id",
        "event.id AS event_id",
        "event.time.elapsed",
        "event.time.extra",
        "event.team.id AS team_id",
        "event.player.id AS player_id",
        "event.assist.id AS assist_id",
        "event.type AS event_type",
        "event.detail AS event_detail",
        "is_corrupt",
    )


def _load_feed(
    spark: SparkSession, source: str, warehouse: str | None, feed: str
) -> DataFrame:
    store = Warehouse(spark, warehouse)
    load_files(
        store, filter_by_feeds(read_table(spark, source, "landing_files"), feed), [feed]
    )
    return get_bronze_table(store, feed).read()
