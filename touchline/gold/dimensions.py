"""The four dimensions, each fully rebuilt from the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.functions.cleaning import is_digits
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.keys import surrogate_key
from touchline.operators.dedup import latest_per_key
from touchline.operators.dimensions import build_scd1_dimension, with_inferred_members
from touchline.sources.schemas import PLAYER_ATTRIBUTES

# Default for inferred members, i.e. players that appear only in events (Portuguese for unknown).
UNKNOWN = "Desconhecido"
PLACEHOLDER_VALUES = {
    "player_firstname": UNKNOWN,
    "player_lastname": UNKNOWN,
    "player_country": UNKNOWN,
    "player_place": UNKNOWN,
    "player_nationality": UNKNOWN,
    "is_injured": False,
}

# A change in any of these columns creates a new SCD Type 2 version of the player.
TRACKED_PLAYER_COLUMNS = (
    "player_name",
    "is_injured",
    "player_weight_kg",
    "player_nationality",
)


def team_dimension(teams: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Build the team dimension, with one row per team."""
    return build_scd1_dimension(
        teams, ["team_id"], "team_sk", keep_repeats=keep_repeats
    )


def stadium_dimension(stadiums: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Build the stadium dimension, with one row per stadium."""
    return build_scd1_dimension(
        stadiums, ["stadium_id"], "stadium_sk", keep_repeats=keep_repeats
    )


def tournament_dimension(
    tournaments: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Build the tournament dimension, with one row per tournament and season.

    The id is renamed to ``tournament_scr_id`` for compatibility with existing reports.
    """
    return build_scd1_dimension(
        tournaments,
        ["tournament_id", "season_year"],
        "tournament_sk",
        renames={"tournament_id": "tournament_scr_id"},
        keep_repeats=keep_repeats,
    )


def player_dimension(
    players: DataFrame, events: DataFrame, infer_from_assists: bool = False
) -> DataFrame:
    """Build a golden record per registered player, plus inferred members for event-only players.

    Players who appear only in assists are not inferred unless ``infer_from_assists`` is set.
    """
    if infer_from_assists:
        stack_expr = (
            "stack(2, player_id, player_name, assist_player_id, assist_player_name)"
        )
        events = events.selectExpr(f"{stack_expr} AS (player_id, player_name)")
    tiebreakers = [
        "player_name",
        *(name for name in PLAYER_ATTRIBUTES if name != "player_name"),
    ]
    members = with_inferred_members(
        get_latest_player_snapshots(players, tiebreakers),
        get_numeric_player_mentions(events),
        "player_id",
        {column: lit(value) for column, value in PLACEHOLDER_VALUES.items()},
    )
    return members.select(
        surrogate_key("player_id").alias("player_sk"),
        *named_exprs(player_src_id="player_id"),
        *PLAYER_ATTRIBUTES,
    )


def get_latest_player_snapshots(
    players: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each player's latest snapshot, using them in order to break ties."""
    order_by = ["ingestion_date", *columns]
    registered = players.where(all_not_null("player_id")).selectExpr(
        "player_id", *order_by
    )
    return latest_per_key(registered, ["player_id"], order_by).drop("ingestion_date")


def get_numeric_player_mentions(events: DataFrame) -> DataFrame:
    """Return ids and names eligible as inferred members.

    Non-numeric ids, such as a coach's, are not players and are excluded.
    """
    mentions = events.groupBy("player_id", "player_name").count()
    # Referencing the count blocks predicate pushdown, which would run the regex on every event.
    return mentions.where(f"if(`count` > 0, {is_digits('player_id')}, false)").drop(
        "count"
    )


def get_player_names(players: DataFrame, events: DataFrame) -> DataFrame:
    """Return (player_id, player_name) as in the dimension, without reading its other columns."""
    registered = get_latest_player_snapshots(players, ["player_name"])
    return with_inferred_members(
        registered, get_numeric_player_mentions(events), "player_id", {}
    )


def select_unique_attributes(
    df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``keys`` and ``columns``, deduplicated by key so that a join cannot fan out."""
    return latest_per_key(df.select(*keys, *columns), keys, columns)


def get_team_names(teams: DataFrame) -> DataFrame:
    """Return one (team_id, team_name) row per team."""
    return select_unique_attributes(teams, ["team_id"], "team_name")
