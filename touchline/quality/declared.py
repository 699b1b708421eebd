"""Data quality rules for the star schema and key constraints for its source tables."""

from __future__ import annotations

from touchline.quality.rules import (
    WARN,
    Rule,
    accepted_values,
    not_null,
    relationships,
    unique,
)

# The seasons that the platform covers, 2010 to 2024.
ACCEPTED_SEASONS = range(2010, 2025)

# Freshness thresholds: the maximum time between loads of each silver table.
LOAD_INTERVAL_HOURS = {
    "silver_teams": 30 * 24,
    "silver_stadiums": 30 * 24,
    "silver_players": 7 * 24,
    "silver_matches": 24,
    "silver_events": 24,
}


def _key(table: str, column: str) -> tuple[Rule, Rule]:
    return unique(table, column), not_null(table, column)


RULES = (
    *_key("dim_teams", "team_sk"),
    *_key("dim_tournaments", "tournament_sk"),
    *_key("dim_stadiums", "stadium_sk"),
    *_key("dim_stadiums", "stadium_id"),
    *_key("dim_players", "player_sk"),
    *_key("dim_players", "player_src_id"),
    *_key("fact_matches", "match_sk"),
    not_null("fact_matches", "home_team_sk"),
    not_null("fact_matches", "match_season_year"),
    accepted_values("fact_matches", "match_season_year", ACCEPTED_SEASONS),
    *_key("fact_events", "event_sk"),
    not_null("fact_events", "match_sk"),
    not_null("fact_events", "team_sk"),
    not_null("fact_events", "match_src_id"),
    not_null("fact_events", "match_minute_abs"),
    not_null("fact_events", "extra_time"),
    relationships("fact_events", "match_sk", ("fact_matches", "match_sk")),
    relationships("fact_events", "team_sk", ("dim_teams", "team_sk")),
    # Warn only: coaches and players who only appear in assists have no row in the dimension.
    relationships("fact_events", "player_sk", ("dim_players", "player_sk"), WARN),
    relationships(
        "fact_events", "assist_player_sk", ("dim_players", "player_sk"), WARN
    ),
)

# Constraints audited on the silver tables, where failures can be traced and fixed.
BUSINESS_KEYS = {
    "silver_teams": ("team_id",),
    "silver_stadiums": ("stadium_id",),
    "silver_tournaments": ("tournament_id", "season_year"),
    "silver_players": ("player_id",),
    "silver_matches": ("match_id",),
    "silver_events": ("event_sk",),
    "match_updates": ("match_id",),
    "event_updates": ("event_sk",),
}

REQUIRED_COLUMNS = {
    "silver_matches": ("home_team_id", "match_season_year"),
    "silver_events": ("match_src_id", "team_id", "match_minute_abs", "extra_time"),
}

_TEAM_PARENT_KEY = ("silver_teams", "team_id")
_PLAYER_PARENT_KEY = ("known_players", "player_id")
FOREIGN_KEYS = (
    relationships("silver_events", "match_src_id", ("silver_matches", "match_id")),
    relationships("silver_events", "team_id", _TEAM_PARENT_KEY),
    relationships("silver_events", "player_id", _PLAYER_PARENT_KEY, WARN),
    relationships("silver_events", "assist_player_id", _PLAYER_PARENT_KEY, WARN),
    relationships("silver_matches", "home_team_id", _TEAM_PARENT_KEY, WARN),
    relationships("silver_matches", "away_team_id", _TEAM_PARENT_KEY, WARN),
    relationships(
        "silver_matches", "venue_id", ("silver_stadiums", "stadium_id"), WARN
    ),
)


def get_table_rules(table: str) -> list[Rule]:
    """Return the data quality rules declared for a gold table."""
    return [rule for rule in RULES if rule.table == table]
