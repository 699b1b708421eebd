"""Parsing of landing files (one row per file) into raw records, leaving values unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    lower,
    to_json,
    transform,
    when,
)

from touchline.functions import formats
from touchline.functions.expressions import named_exprs
from touchline.sources import schemas

CSV_FEEDS = {
    "matches": tuple(schemas.MATCH_FIELDS),
    "tournaments": tuple(schemas.TOURNAMENT_FIELDS),
    "stadiums": (*schemas.TEAM_FIELDS, *schemas.STADIUM_FIELDS),
}
FEEDS = (*CSV_FEEDS, "players", "events")

_LINEAGE_COLUMNS = ("source_file", "line_no", "delivered_at")


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``<folder>/<feed>/`` as rows of the landing table."""
    files_df = spark.read.format("binaryFile").load(f"{folder}/*/*")
    return files_df.selectExpr(
        "path AS file_path",
        "element_at(split(path, '/'), -2) AS feed",
        "convert_timezone('UTC', modificationTime) AS delivered_at",
        "content",
    )


def filter_by_feeds(files_df: DataFrame, *feeds: str) -> DataFrame:
    """Return the files whose feed name exactly matches one of ``feeds``."""
    return files_df.where(col("feed").isin(*feeds))


def decode_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``encoding`` and its ``text``, which is null if it cannot be decoded.

    Decoding and parsing cost far more than reading, so a landing table stored in fewer files
    than there are cores is repartitioned first.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if 0 < len(files_df.inputFiles()) < parallelism:
        files_df = files_df.repartition(parallelism, "file_path")
    with_encoding_df = files_df.withColumn(
        "encoding", formats.sniff_encoding("content")
    )
    return with_encoding_df.withColumn(
        "text", formats.decode_text("content", "encoding")
    )


def parse_feed_records(
    decoded_df: DataFrame, feed: str, loaded_at: Column, spread: bool = False
) -> DataFrame:
    """Parse one feed's decoded files into records, keeping and flagging malformed ones.

    With ``spread``, lines are repartitioned first so that a large file is parsed in parallel.
    """
    files_df = decoded_df.select(
        *named_exprs(source_file="file_path"),
        "delivered_at",
        formats.first_line("text").alias("first_line"),
        formats.split_lines("text").alias("lines"),
    )
    if feed in CSV_FEEDS:
        records_df = _parse_csv_records(files_df, CSV_FEEDS[feed], spread)
    else:
        parse_fn = {"players": _parse_player_records, "events": _parse_event_records}[
            feed
        ]
        records_df = parse_fn(_explode_lines(files_df, spread))
    return records_df.withColumn("ingestion_date", loaded_at)


def parse_player_document(payload: str) -> Column:
    """Parse a player payload's declared fields; return null unless it is exactly one JSON object."""
    is_valid = formats.parse_json_object(payload).isNotNull()
    return when(
        is_valid, formats.parse_json_fields(payload, schemas.PLAYER_DOCUMENT_SCHEMA)
    )


def _explode_lines(files_df: DataFrame, spread: bool) -> DataFrame:
    # posexplode_outer stops Spark from inferring a filter that would decode every file twice more.
    lines = files_df.selectExpr("*", "posexplode_outer(lines) AS (line_index, line)")
    numbered_df = lines.where("line <> ''").withColumn(
        "line_no", expr("line_index + 1L")
    )
    return numbered_df.repartition("source_file", "line_no") if spread else numbered_df


def _parse_csv_records(
    files_df: DataFrame, columns: Sequence[str], spread: bool
) -> DataFrame:
    """Parse CSV records, resolving columns by header name once per file.

    Undeclared columns are kept in the ``added_columns`` map.
    """
    declared_names_sql = ", ".join(f"'{column}'" for column in columns)
    with_header_df = files_df.withColumn(
        "header", transform(formats.parse_csv_fields("first_line"), _lower)
    )
    with_positions_df = with_header_df.select(
        "*",
        *named_exprs(
            header_no="array_position(lines, first_line)",
            places=f"transform(array({declared_names_sql}), name -> int(array_position(header, name)) - 1)",
            added=f"""transform(array_except(header, array({declared_names_sql})),
                name -> struct(name, int(array_position(header, name)) - 1 AS place))""",
        ),
    )
    parsed_df = (
        _explode_lines(with_positions_df, spread)
        .where("line_no > header_no")
        .withColumn("split", formats.parse_csv_fields("line"))
        .withColumn("fields", expr("if(size(split) = size(header), split, NULL)"))
    )
    value_exprs = (
        f"nullif(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(columns)
    )
    return parsed_df.selectExpr(
        *_LINEAGE_COLUMNS,
        *value_exprs,
        """if(fields IS NULL, NULL, map_from_entries(transform(
             added, extra -> struct(extra.name, nullif(fields[extra.place], '')))))
           AS added_columns""",
        "fields IS NULL AS is_corrupt",
        "if(fields IS NULL, line, NULL) AS raw_line",
    )


def _lower(name: Column) -> Column:
    return lower(name)


def _parse_player_records(lines: DataFrame) -> DataFrame:
    return lines.withColumn("document", parse_player_document("line")).selectExpr(
        *_LINEAGE_COLUMNS,
        "line AS payload",
        "document.player",
        "document IS NULL AS is_corrupt",
    )


def _parse_event_records(lines: DataFrame) -> DataFrame:
    """Parse the declared event fields, keeping the raw line so that new keys are not lost."""
    # A string field accepts any JSON value. If one starts like an object or array, the line is
    # reparsed with variant types to check whether the value is really nested JSON.
    variant_document = formats.parse_json_fields(
        "line", schemas.EVENT_DOCUMENT_SCHEMA.replace("string", "variant")
    )

    def null_if_malformed(document: Column) -> Column:
        may_be_nested = exists(_event_string_values(document), _starts_json_container)
        is_nested = exists(
            _event_string_values(variant_document),
            lambda v: _starts_json_container(to_json(v)),
        )
        return when(may_be_nested & is_nested, None).otherwise(document)

    parsed = array(formats.parse_json_object("line", schemas.EVENT_DOCUMENT_SCHEMA))
    return lines.withColumn(
        "document", transform(parsed, null_if_malformed)[0]
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        "document.match_id",
        "document.events",
        "document IS NULL AS is_corrupt",
        "line AS raw_line",
    )


def _event_string_values(document: Column) -> Column:
    """Return an array of all values in an event document that are declared as strings."""

    def extract_strings(event: Column) -> Column:
        participants = (event[role] for role in ("team", "player", "assist"))
        top_level_values = (event[key] for key in ("id", "type", "detail", "comments"))
        return array(
            *top_level_values,
            *(
                participant[key]
                for participant in participants
                for key in ("id", "name")
            ),
        )

    event_values = coalesce(
        flatten(transform(document["events"], extract_strings)), array()
    )
    return concat(array(document["match_id"]), event_values)


def _starts_json_container(text: Column) -> Column:
    return text.isNotNull() & (text.startswith("{") | text.startswith("["))
