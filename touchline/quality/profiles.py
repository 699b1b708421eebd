"""Profiling of incoming data: file encodings, header drift and column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import named_exprs, quoted
from touchline.functions.formats import first_line
from touchline.operators.frames import create_small_dataframe
from touchline.operators.joins import lookup_join
from touchline.operators.layout import repartition_by_size, estimate_partition_count
from touchline.session import ROWS_PER_TASK, get_setting
from touchline.sources.inputs import read_table
from touchline.sources.landing import CSV_FEEDS, decode_files, filter_by_feeds
from touchline.sources.schemas import EVENT_FIELDS
from touchline.sources.scratch import materialize


def audit_encodings(files_df: DataFrame) -> DataFrame:
    """Return each file's encoding, its text hash and the earlier file it duplicates, if any."""
    hashes_df = materialize(
        decode_files(files_df).selectExpr(
            "file_path",
            "feed",
            "delivered_at",
            "encoding",
            "text IS NOT NULL AS is_decodable",
            "bigint(length(content)) AS byte_count",
            "bigint(length(text)) AS char_count",
            "md5(text) AS text_md5",
        )
    )
    originals_df = (
        hashes_df.where("char_count > 0")
        .groupBy("feed", "text_md5")
        .agg(*named_exprs(original="min(struct(delivered_at, file_path)).file_path"))
    )
    return (
        lookup_join(hashes_df, originals_df, ["feed", "text_md5"])
        .selectExpr("*", "nullif(original, file_path) AS duplicate_of")
        .drop("feed", "delivered_at", "original")
    )


def detect_header_drift(files_df: DataFrame) -> DataFrame:
    """Return file counts, first and last seen times and distinct positions per CSV feed and column.

    Headers are split leniently so that malformed ones still appear in the report.
    """
    header_lines_df = decode_files(filter_by_feeds(files_df, *CSV_FEEDS)).select(
        "feed", "delivered_at", first_line("text").alias("header")
    )
    agg_exprs = named_exprs(
        files="count(*)", first_seen="min(delivered_at)", last_seen="max(delivered_at)"
    )
    headers_df = materialize(
        header_lines_df.groupBy("feed", "header").agg(*agg_exprs)
    ).where("header IS NOT NULL")
    column_stats_df = (
        headers_df.selectExpr(
            "*",
            """transform(split(header, ','), name -> lower(trim(replace(name, '"')))) AS names""",
        )
        .selectExpr(
            "*", "explode(array_distinct(array_remove(names, ''))) AS column_name"
        )
        .groupBy("feed", "column_name")
        .agg(
            *named_exprs(
                files_with="sum(files)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
                distinct_positions="count(DISTINCT array_position(names, column_name))",
            )
        )
    )
    feed_totals_df = headers_df.groupBy("feed").agg(*named_exprs(files="sum(files)"))
    return lookup_join(column_stats_df, feed_totals_df, "feed").selectExpr(
        "feed",
        "column_name",
        "files_with",
        "files - files_with AS files_without",
        "first_seen",
        "last_seen",
        "distinct_positions",
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's completeness, cardinality, maximum length and most frequent value."""
    counts_df = _value_counts(df, columns)
    profile_df = counts_df.groupBy("place").agg(
        *named_exprs(
            row_count="sum(n)",
            null_count="sum(if(value IS NULL, n, 0))",
            blank_count="sum(if(trim(value) = '', n, 0))",
            distinct_count="count(value)",
            max_length="max(length(value))",
            top_value="min(if(value IS NULL, NULL, struct(-n, value))).value",
            top_count="max(if(value IS NULL, 0, n))",
        )
    )
    indexed_columns = list(enumerate(columns))
    names_df = create_small_dataframe(
        df.sparkSession, indexed_columns, "place int, column_name string"
    )
    count_columns = [
        "row_count",
        "null_count",
        "blank_count",
        "distinct_count",
        "top_count",
    ]
    return (
        names_df.join(profile_df, "place", "left")
        .drop("place")
        .fillna(0, count_columns)
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count per column index and value, as (place, value, n).

    In a large table, columns whose cardinality exceeds the per-task row limit are repartitioned
    before aggregation. The approximate cardinality only selects those columns; all counts are exact.
    """
    string_exprs = {
        index: f"string({quoted(name)})" for index, name in enumerate(columns)
    }

    def unpivot(exprs: Mapping[int, str]) -> DataFrame:
        stack_args = ", ".join(f"{index}, {expr}" for index, expr in exprs.items())
        return df.selectExpr(f"stack({len(exprs)}, {stack_args}) AS (place, value)")

    def count_values(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy("place", "value").agg(*named_exprs(n="count(*)"))

    high_cardinality = {}
    if estimate_partition_count(df, df.count()):
        cardinalities = df.selectExpr(
            *(f"approx_count_distinct({quoted(c)})" for c in columns)
        ).first()
        rows_per_task = get_setting(df.sparkSession, ROWS_PER_TASK)
        high_cardinality = {
            index: count
            for index, count in enumerate(cardinalities)
            if count > rows_per_task
        }
    if not high_cardinality:
        return count_values(unpivot(string_exprs))
    low_cardinality_df = unpivot(string_exprs).where(
        f"value IS NULL OR place NOT IN ({', '.join(map(str, high_cardinality))})"
    )
    high_cardinality_df = unpivot(
        {index: string_exprs[index] for index in high_cardinality}
    ).where("value IS NOT NULL")
    return count_values(low_cardinality_df).union(
        count_values(
            repartition_by_size(
                high_cardinality_df, ["place", "value"], sum(high_cardinality.values())
            )
        )
    )


def landing_encoding_audit(spark: SparkSession, source: str) -> DataFrame:
    """Detect each landing file's encoding and flag files that duplicate an earlier file's text."""
    return audit_encodings(read_table(spark, source, "landing_files"))


def landing_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report schema drift in the headers of each CSV feed."""
    return detect_header_drift(read_table(spark, source, "landing_files"))


def silver_events_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every declared column of ``silver_events`` except ``ingestion_date``."""
    events_df = read_table(spark, source, "silver_events")
    return profile_columns(events_df, [*EVENT_FIELDS, "source_file"])
