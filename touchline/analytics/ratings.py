"""Club ratings computed from match results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import IS_VALID_RESULT, OUTCOME_SQL
from touchline.gold.standings import explode_team_results
from touchline.operators.graphs import propagate
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_table
from touchline.sources.schemas import to_ddl
from touchline.sources.scratch import materialize

ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SCALE = 400.0

STRENGTH_CENTRE, STRENGTH_ITERATIONS = 100, 10
# Pseudo-count of draws against an average club; shrinks small-sample ratings towards the centre.
STRENGTH_PRIOR_MATCHES = 5

_ELO_COLUMNS = {
    **dict.fromkeys(["tournament_id", "team_id", "match_count"], "bigint"),
    **dict.fromkeys(["rating", "peak_rating"], "double"),
}


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each club's final and peak Elo rating per tournament.

    Each update depends on earlier ones, so the work is parallelized across tournaments. Spark
    sorts each tournament and streams it through one task, which holds only its clubs' ratings.
    """

    # Nested so that it is pickled by value and executors do not need to import this package.
    def compute_partition_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for tournament, tournament_matches in groupby(rows, itemgetter(0)):
            team_states = defaultdict(lambda: (0, ELO_START, ELO_START))
            for _, home, away, result in tournament_matches:
                expected = 1 / (
                    1
                    + 10 ** ((team_states[away][1] - team_states[home][1]) / ELO_SCALE)
                )
                home_delta = ELO_STEP * (result - expected)
                for team, delta in ((home, home_delta), (away, -home_delta)):
                    count, rating, peak = team_states[team]
                    team_states[team] = (
                        count + 1,
                        rating + delta,
                        max(peak, rating + delta),
                    )
            columns = [
                [tournament] * len(team_states),
                team_states,
                *zip(*team_states.values(), strict=True),
            ]
            yield pa.record_batch(
                [list(column) for column in columns], list(_ELO_COLUMNS)
            )

    valid_matches = matches.where(
        f"{IS_VALID_RESULT} AND {all_not_null('tournament_id', 'match_date')}"
    )
    result_sql = f"decode({OUTCOME_SQL}, 'home', 1D, 'draw', 0.5D, 0D) AS home_result"
    return (
        valid_matches.repartition("tournament_id")
        .sortWithinPartitions("tournament_id", "match_date", "match_id")
        .selectExpr("tournament_id", "home_team_id", "away_team_id", result_sql)
        .mapInArrow(compute_partition_ratings, to_ddl(_ELO_COLUMNS))
    )


def compute_strength_ratings(
    matches: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Rate all clubs on a common scale as mean goal margin plus mean opponent strength."""
    head_to_head = (
        explode_team_results(matches.where(IS_VALID_RESULT))
        .groupBy("team_id", "opponent_id")
        .agg(
            *named_exprs(
                meetings="count(*)", margin="sum(goals_scored) - sum(goals_conceded)"
            )
        )
    )
    team_totals = materialize(
        head_to_head.groupBy("team_id").agg(
            *named_exprs(match_count="sum(meetings)", total_margin="sum(margin)")
        )
    )
    smoothed_count = f"(match_count + {STRENGTH_PRIOR_MATCHES})"
    edges = lookup_join(head_to_head, team_totals, "team_id", "inner").selectExpr(
        "opponent_id AS source",
        "team_id AS target",
        f"meetings / {smoothed_count} AS weight",
    )
    nodes = team_totals.selectExpr(
        "team_id AS node", f"total_margin / {smoothed_count} AS base", "0D AS value"
    )
    strengths = propagate(nodes, materialize(edges), iterations)
    return lookup_join(team_totals, strengths, {"team_id": "node"}).selectExpr(
        *team_totals.columns, f"{STRENGTH_CENTRE} + value AS rating"
    )


def team_elo_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate clubs match by match within each tournament, carrying ratings across seasons."""
    return compute_elo_ratings(read_table(spark, source, "silver_matches"))


def team_strength_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate all clubs across competitions by goal margin, adjusted for opponent strength."""
    return compute_strength_ratings(read_table(spark, source, "silver_matches"))
