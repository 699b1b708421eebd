"""Schemas of the input tables and the five source feeds."""

from __future__ import annotations

from collections.abc import Mapping

MATCH_FIELDS = {
    "match_id": "bigint",
    "home_team_id": "bigint",
    "away_team_id": "bigint",
    "venue_id": "bigint",
    "tournament_id": "bigint",
    "match_season_year": "int",
    "match_date": "timestamp_ntz",
    "match_round": "string",
    "match_status": "string",
    "match_referee": "string",
    "home_team_goals": "int",
    "away_team_goals": "int",
    "home_team_halftime_goals": "int",
    "away_team_halftime_goals": "int",
    "home_team_fulltime_goals": "int",
    "away_team_fulltime_goals": "int",
}
TEAM_FIELDS = {
    "team_id": "bigint",
    "team_name": "string",
    "team_code": "string",
    "country_name": "string",
    "founded_year": "int",
}
STADIUM_FIELDS = {
    "stadium_id": "bigint",
    "stadium_name": "string",
    "stadium_city": "string",
    "stadium_state": "string",
    "stadium_road": "string",
    "stadium_district": "string",
    "stadium_country": "string",
    "stadium_capacity": "int",
    "stadium_surface": "string",
}
TOURNAMENT_FIELDS = {
    "tournament_id": "bigint",
    "season_year": "int",
    "tournament_name": "string",
    "country_name": "string",
    "season_start": "date",
    "season_end": "date",
    "is_current_season": "boolean",
}
PLAYER_ATTRIBUTES = {
    "player_age": "int",
    "player_firstname": "string",
    "player_lastname": "string",
    "player_name": "string",
    "is_injured": "boolean",
    "player_birth_date": "date",
    "player_country": "string",
    "player_place": "string",
    "player_height_cm": "int",
    "player_weight_kg": "int",
    "player_nationality": "string",
}
EVENT_FIELDS = {
    "event_sk": "bigint",
    "match_src_id": "bigint",
    "team_id": "bigint",
    "team_name": "string",
    "player_id": "string",
    "player_name": "string",
    "assist_player_id": "string",
    "assist_player_name": "string",
    "minute": "int",
    "extra_time": "int",
    "match_minute_abs": "int",
    "event_type": "string",
    "event_detail": "string",
    "comments": "string",
}

_PARTY = "struct<id:string,name:string>"
EVENT_ARRAY_SCHEMA = (
    "array<struct<id:string,time:struct<elapsed:int,extra:int>,"
    f"team:{_PARTY},player:{_PARTY},assist:{_PARTY},type:string,detail:string,comments:string>>"
)
EVENT_DOCUMENT_SCHEMA = f"match_id string, events {EVENT_ARRAY_SCHEMA}"

# Read every scalar as a string: the feed sends IDs and measurements as both numbers and strings.
PLAYER_DOCUMENT_SCHEMA = """player struct<
    id string, name string, firstname string, lastname string, age string,
    birth struct<date string, place string, country string>,
    nationality string, height string, weight string, injured string>"""

_LINEAGE_COLUMNS = {"source_file": "string", "ingestion_date": "timestamp_ntz"}
_MATCH_TABLE_COLUMNS = {
    **MATCH_FIELDS,
    "is_finished": "boolean",
    "ingestion_date": "timestamp_ntz",
}
_EVENT_TABLE_COLUMNS = {**EVENT_FIELDS, **_LINEAGE_COLUMNS}

TABLE_SCHEMAS = {
    "landing_files": {
        "file_path": "string",
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "content": "binary",
    },
    "bronze_matches": {
        "record_id": "bigint",
        **dict.fromkeys(MATCH_FIELDS, "string"),
        **_LINEAGE_COLUMNS,
    },
    "bronze_players": {"record_id": "bigint", "payload": "string", **_LINEAGE_COLUMNS},
    "bronze_events": {
        "record_id": "bigint",
        "match_id": "string",
        "events": EVENT_ARRAY_SCHEMA,
        **_LINEAGE_COLUMNS,
    },
    "silver_teams": {**TEAM_FIELDS, "is_national": "boolean", **_LINEAGE_COLUMNS},
    "silver_stadiums": {**STADIUM_FIELDS, **_LINEAGE_COLUMNS},
    "silver_tournaments": {**TOURNAMENT_FIELDS, "source_file": "string"},
    "silver_players": {"player_id": "string", **PLAYER_ATTRIBUTES, **_LINEAGE_COLUMNS},
    "silver_matches": _MATCH_TABLE_COLUMNS,
    "silver_events": _EVENT_TABLE_COLUMNS,
    "match_updates": _MATCH_TABLE_COLUMNS,
    "event_updates": _EVENT_TABLE_COLUMNS,
}

SILVER_TABLES = tuple(name for name in TABLE_SCHEMAS if name.startswith("silver_"))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
