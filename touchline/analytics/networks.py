"""Graph analytics on events: the player assist network and the club transfer network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import named_exprs
from touchline.functions.football import IS_SCORED_GOAL, is_identified
from touchline.operators.graphs import (
    connected_components,
    build_edges_by_shared_value,
    page_rank,
)
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_table, read_tables
from touchline.sources.scratch import materialize

DAMPING, RANK_ITERATIONS = 0.85, 10


def compute_assist_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank over edges from scorer to assister, so rank accrues to the assisters."""
    assisted_goals = events.where(f"""{IS_SCORED_GOAL} AND player_id <> assist_player_id
            AND {is_identified()} AND {is_identified("assist_player_id")}""")
    edges = assisted_goals.groupBy(
        *named_exprs(source="player_id", target="assist_player_id")
    ).agg(*named_exprs(weight="count(DISTINCT event_sk)"))
    return page_rank(edges, DAMPING, RANK_ITERATIONS).selectExpr(
        "node AS player_id",
        "weight_in AS assists",
        "weight_out AS assisted_goals",
        "score",
    )


def find_transfer_components(
    events: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Find connected components of known clubs, linking clubs that share a registered player."""
    squads = events.where("event_detail IS DISTINCT FROM 'Own Goal'").select(
        "team_id", "player_id"
    )
    squads = lookup_join(
        squads.distinct(), teams.select("team_id").distinct(), "team_id", "semi"
    )
    registered_ids = players.select("player_id").distinct()
    squads = materialize(lookup_join(squads, registered_ids, "player_id", "semi"))
    nodes = squads.groupBy(*named_exprs(node="team_id")).agg(
        *named_exprs(player_count="count(*)")
    )
    components = connected_components(
        nodes, build_edges_by_shared_value(squads, "team_id", "player_id")
    )
    component_sizes = components.groupBy("component").agg(
        *named_exprs(market_size="count(*)")
    )
    return lookup_join(components, component_sizes, "component").selectExpr(
        "node AS team_id", "component AS market_id", "market_size", "player_count"
    )


def assist_network_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score players by their influence in the assist network."""
    return compute_assist_pagerank(read_table(spark, source, "silver_events"))


def club_transfer_components(spark: SparkSession, source: str) -> DataFrame:
    """Group clubs into transfer markets."""
    return find_transfer_components(
        *read_tables(spark, source, "silver_events", "silver_teams", "silver_players")
    )
