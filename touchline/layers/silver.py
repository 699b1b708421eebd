"""Silver layer: clean, cast and deduplicate bronze records, keeping the latest per key.

Records without a valid key are quarantined in their raw form in ``rejected/<table>``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from touchline.functions import cleaning
from touchline.functions.clock import current_utc_literal
from touchline.functions.expressions import prevent_inlining, all_not_null, named_exprs
from touchline.operators.dedup import latest_per_key, require_unique
from touchline.session import run_concurrently
from touchline.sources import schemas
from touchline.sources.inputs import read_table
from touchline.sources.landing import (
    decode_files,
    parse_feed_records,
    filter_by_feeds,
    parse_player_document,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Check, Warehouse

# Exact values the feeds use for the domestic clubs' country and a finished match's status.
HOME_COUNTRY = "Brazil"
FINISHED_STATUS = "Match Finished"

_LINEAGE_COLUMNS = ("source_file", "ingestion_date")


@dataclass(frozen=True)
class CleaningResult:
    """Accepted rows for a silver table and the raw records that were rejected.

    ``offered`` holds (source_file, is_usable) for every input record, for row count reconciliation.
    """

    accepted: DataFrame
    rejected: DataFrame
    offered: DataFrame


def clean_matches(raw: DataFrame) -> CleaningResult:
    """Clean, cast and deduplicate matches. Raw ids may contain artifacts of incorrect decoding."""
    text_exprs = {
        name: cleaning.clean_miscoded_text(name) for name in schemas.MATCH_FIELDS
    }
    typed_df = _cast_columns(
        _build_candidates(raw, text_exprs),
        schemas.MATCH_FIELDS,
        parse_number=cleaning.parse_whole_number,
    )
    flagged_df = typed_df.withColumn(
        "is_finished", F.expr(f"match_status <=> '{FINISHED_STATUS}'")
    )
    return _validate_and_deduplicate(
        flagged_df,
        ["match_id"],
        [*schemas.MATCH_FIELDS, "is_finished", *_LINEAGE_COLUMNS],
    )


def clean_events(raw: DataFrame) -> CleaningResult:
    """Flatten and clean events, keeping each event from the latest document that contains it."""
    exploded_df = raw.selectExpr("*", "posexplode(events) AS (element_index, event)")
    events = exploded_df.drop("events", "raw_line")
    field_paths = {
        "event_sk": "event.id",
        "match_src_id": "match_id",
        "team_id": "event.team.id",
        "team_name": "event.team.name",
        "player_id": "event.player.id",
        "player_name": "event.player.name",
        "assist_player_id": "event.assist.id",
        "assist_player_name": "event.assist.name",
        "event_type": "event.type",
        "event_detail": "event.detail",
    }
    text_exprs = {name: cleaning.clean_text(path) for name, path in field_paths.items()}
    id_types = dict.fromkeys(["event_sk", "match_src_id", "team_id"], "bigint")
    typed_df = _cast_columns(
        _build_candidates(events, text_exprs), id_types
    ).selectExpr(
        "*",
        "_raw.event.time.elapsed AS minute",
        "coalesce(_raw.event.time.extra, 0) AS extra_time",
        "try_add(_raw.event.time.elapsed, coalesce(_raw.event.time.extra, 0)) AS match_minute_abs",
        "_raw.event.comments",
    )
    return _validate_and_deduplicate(
        typed_df, ["event_sk"], [*schemas.EVENT_FIELDS, *_LINEAGE_COLUMNS]
    )


def clean_players(raw: DataFrame) -> CleaningResult:
    """Clean and deduplicate players, parsing values like '181 cm' as numbers. Ids remain strings."""
    field_paths = {
        "player_id": "id",
        "player_age": "age",
        "player_firstname": "firstname",
        "player_lastname": "lastname",
        "player_name": "name",
        "is_injured": "injured",
        "player_birth_date": "birth.date",
        "player_country": "birth.country",
        "player_place": "birth.place",
        "player_height_cm": "height",
        "player_weight_kg": "weight",
        "player_nationality": "nationality",
    }
    parsed_df = raw if "player" in raw.columns else _parse_player_payload(raw)
    text_exprs = {
        name: cleaning.clean_text(f"player.{path}")
        for name, path in field_paths.items()
    }
    typed_df = _cast_columns(
        _build_candidates(parsed_df, text_exprs),
        schemas.PLAYER_ATTRIBUTES,
        parse_number=lambda column, _: cleaning.parse_measure(column),
    )
    candidates = typed_df.withColumn(
        "player_id", F.expr(f"if({cleaning.is_digits('player_id')}, player_id, NULL)")
    )
    return _validate_and_deduplicate(
        candidates, ["player_id"], [*field_paths, *_LINEAGE_COLUMNS]
    )


def clean_teams(raw: DataFrame) -> CleaningResult:
    """Clean and deduplicate teams from the stadiums feed, which lists each team with its stadium."""
    typed_df = _cast_columns(
        _build_csv_candidates(raw, schemas.TEAM_FIELDS), schemas.TEAM_FIELDS
    )
    flagged_df = typed_df.withColumn(
        "is_national", F.expr(f"country_name <=> '{HOME_COUNTRY}'")
    )
    return _validate_and_deduplicate(
        flagged_df,
        ["team_id"],
        [*schemas.TEAM_FIELDS, "is_national", *_LINEAGE_COLUMNS],
    )


def clean_stadiums(raw: DataFrame) -> CleaningResult:
    """Clean and deduplicate stadiums, keeping one row even when several teams share a stadium."""
    typed_df = _cast_columns(
        _build_csv_candidates(raw, schemas.STADIUM_FIELDS), schemas.STADIUM_FIELDS
    )
    return _validate_and_deduplicate(
        typed_df, ["stadium_id"], [*schemas.STADIUM_FIELDS, *_LINEAGE_COLUMNS]
    )


def clean_tournaments(raw: DataFrame) -> CleaningResult:
    """Clean and deduplicate tournaments, keeping one row per tournament and season."""
    candidates = _build_csv_candidates(raw, schemas.TOURNAMENT_FIELDS).withColumn(
        "is_current_season", lower("is_current_season")
    )
    return _validate_and_deduplicate(
        _cast_columns(candidates, schemas.TOURNAMENT_FIELDS),
        ["tournament_id", "season_year"],
        [*schemas.TOURNAMENT_FIELDS, "source_file"],
    )


# Maps each silver table to its source feed and cleaning function.
SILVER_TABLES = {
    "silver_teams": ("stadiums", clean_teams),
    "silver_stadiums": ("stadiums", clean_stadiums),
    "silver_tournaments": ("tournaments", clean_tournaments),
    "silver_players": ("players", clean_players),
    "silver_matches": ("matches", clean_matches),
    "silver_events": ("events", clean_events),
}


def publish(
    warehouse: Warehouse, name: str, result: CleaningResult, check: Check | None = None
) -> DataFrame:
    """Overwrite a silver table and its quarantine table; return the written silver table."""
    written_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(name).replace(result.accepted, check),
            lambda: warehouse.table(f"rejected/{name}").replace(result.rejected),
        ],
    )
    return written_df


def _parse_player_payload(raw: DataFrame) -> DataFrame:
    parsed_df = raw.withColumn(
        "document", prevent_inlining(parse_player_document("payload"))
    )
    return parsed_df.selectExpr(
        *raw.columns, "document.player", "document IS NULL AS is_corrupt"
    )


def _build_candidates(raw: DataFrame, text_exprs: Mapping[str, Column]) -> DataFrame:
    """Select the cleaned text columns with the raw record, lineage and an arrival-order sort key.

    Records read from files sort by delivery time, path and line number, and come after records
    stored with a ``record_id``. Elements of the same document keep their array order.
    """
    arrival_exprs = []
    if "line_no" in raw.columns:
        arrival_exprs += [
            "delivered_at",
            "if(line_no IS NULL, NULL, source_file) AS path",
            "line_no",
        ]
    if "record_id" in raw.columns:
        arrival_exprs += ["ingestion_date", "record_id"]
    if "element_index" in raw.columns:
        arrival_exprs += ["element_index"]
    return raw.select(
        *(expr.alias(name) for name, expr in text_exprs.items()),
        *_LINEAGE_COLUMNS,
        *named_exprs(
            _arrival=f"struct({', '.join(arrival_exprs)})",
            _is_corrupt="is_corrupt" if "is_corrupt" in raw.columns else "false",
            _raw="struct(*)",
        ),
    )


def _build_csv_candidates(raw: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return _build_candidates(raw, {name: cleaning.clean_text(name) for name in fields})


def _cast_columns(
    df: DataFrame,
    column_types: Mapping[str, str],
    parse_number: Callable[[str, str], Column] = cleaning.parse_integer,
) -> DataFrame:
    parsers = {
        "int": lambda column: parse_number(column, "int"),
        "bigint": lambda column: parse_number(column, "bigint"),
        "boolean": cleaning.parse_flag,
        "date": cleaning.parse_date,
        "timestamp_ntz": cleaning.parse_utc_time,
    }
    return df.withColumns(
        {
            name: parsers[data_type](name)
            for name, data_type in column_types.items()
            if data_type != "string"
        }
    )


def _validate_and_deduplicate(
    candidates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> CleaningResult:
    has_key = all_not_null(*keys)
    valid_df = candidates.where(has_key).selectExpr(*columns, "_arrival")
    reason_expr = (
        f"if(_is_corrupt, 'malformed record', 'no usable {' and '.join(keys)}')"
    )
    return CleaningResult(
        accepted=latest_per_key(valid_df, keys, ["_arrival"]).drop("_arrival"),
        rejected=candidates.where(f"NOT ({has_key})").selectExpr(
            "_raw.*", f"{reason_expr} AS reason"
        ),
        offered=candidates.selectExpr("source_file", f"{has_key} AS is_usable"),
    )


def silver_build_matches(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the silver matches table with the latest cleaned record for each match."""
    return publish(
        Warehouse(spark, warehouse),
        "silver_matches",
        clean_matches(read_table(spark, source, "bronze_matches")),
        check=lambda written_df: require_unique(
            written_df, "match_id", "silver_matches"
        ),
    )


def silver_build_events(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the silver events table with flattened, cleaned events from bronze."""
    result = clean_events(read_table(spark, source, "bronze_events"))
    written_df = publish(Warehouse(spark, warehouse), "silver_events", result)
    return written_df.drop("team_name", "assist_player_name", "source_file")


def silver_build_players(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the silver players table with the latest parsed document for each player."""
    result = clean_players(read_table(spark, source, "bronze_players"))
    return publish(Warehouse(spark, warehouse), "silver_players", result).drop(
        "source_file"
    )


def silver_build_teams(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the silver teams table with the latest delivered record for each team."""
    return _build_from_files(spark, source, warehouse, "silver_teams")


def silver_build_stadiums(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the silver stadiums table with the latest delivered record for each stadium."""
    return _build_from_files(spark, source, warehouse, "silver_stadiums")


def silver_build_tournaments(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the silver tournaments table with the latest delivered record for each edition."""
    return _build_from_files(spark, source, warehouse, "silver_tournaments")


def _build_from_files(
    spark: SparkSession, source: str, warehouse: str | None, name: str
) -> DataFrame:
    feed, clean_fn = SILVER_TABLES[name]
    files = filter_by_feeds(read_table(spark, source, "landing_files"), feed)
    records = materialize(
        parse_feed_records(decode_files(files), feed, current_utc_literal())
    )
    return publish(Warehouse(spark, warehouse), name, clean_fn(records)).drop(
        "ingestion_date"
    )
