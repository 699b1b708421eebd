"""Monte Carlo simulation of unfinished seasons to estimate title and last-place probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.forecasts.scoring import OUTCOMES
from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.football import EDITION_KEY, IS_COMPLETE, OUTCOME_SQL
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_table
from touchline.sources.scratch import materialize

# With 10,000 runs, the standard error of an estimated probability is at most 0.005.
LOTS, RUNS_PER_LOT = 4, 2_500

_IS_UNPLAYED = "match_status IN ('Not Started', 'Match Postponed')"
_SIDES = ("home", "away")
_MAX_CELLS_PER_BATCH = 1 << 22


def simulate_title_odds(matches: DataFrame) -> DataFrame:
    """Return current points, expected points and finishing odds per team and unfinished edition.

    Outcomes of an unplayed match are weighted by their counts in the home team's home matches and
    the away team's away matches, with add-one smoothing. Teams rank by points, then wins, and tied
    teams share a position. Seeds are derived from the edition key, so results are reproducible.
    """
    pairings = materialize(_with_probabilities(_aggregate_pairings(matches)))
    stack_args = ", ".join(
        f"{side}_team_id, 3 * {side} + draw, open, open * (3 * p_{side} + p_draw)"
        for side in _SIDES
    )
    team_points = (
        pairings.selectExpr(
            *EDITION_KEY, f"stack(2, {stack_args}) AS (team_id, points, open, to_come)"
        )
        .groupBy(*EDITION_KEY, "team_id")
        .agg(
            *named_exprs(points_now="sum(points)", matches_left="sum(open)"),
            *named_exprs(expected_points="round(sum(points + to_come), 10)"),
        )
    )
    return lookup_join(
        team_points, _simulate_final_positions(pairings), [*EDITION_KEY, "team_id"]
    )


def _aggregate_pairings(matches: DataFrame) -> DataFrame:
    """Count outcomes and unplayed matches per home/away pairing in each unfinished edition."""
    valid_matches = matches.where(
        f"{all_not_null(*EDITION_KEY)} AND home_team_id <> away_team_id"
    )
    counts = materialize(
        valid_matches.select(
            "*", *named_exprs(outcome=f"if({IS_COMPLETE}, {OUTCOME_SQL}, NULL)")
        )
        .where(f"outcome IS NOT NULL OR {_IS_UNPLAYED}")
        .groupBy(*EDITION_KEY, "home_team_id", "away_team_id")
        .agg(
            *named_exprs(
                **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
            ),
            *named_exprs(open="count_if(outcome IS NULL)"),
        )
    )
    return lookup_join(
        counts,
        counts.where("open > 0").select(*EDITION_KEY).distinct(),
        EDITION_KEY,
        "semi",
    )


def _with_probabilities(pairings: DataFrame) -> DataFrame:
    joined = pairings
    for side in _SIDES:
        join_keys = [*EDITION_KEY, f"{side}_team_id"]
        counts = named_exprs(
            **{f"{side}_saw_{outcome}": f"sum({outcome})" for outcome in OUTCOMES}
        )
        joined = lookup_join(
            joined, pairings.groupBy(*join_keys).agg(*counts), join_keys
        )
    weights = {
        outcome: f"(1 + home_saw_{outcome} + away_saw_{outcome})"
        for outcome in OUTCOMES
    }
    total = " + ".join(weights.values())
    prob_exprs = {
        f"p_{outcome}": f"{weight} / ({total})" for outcome, weight in weights.items()
    }
    return joined.select(*pairings.columns, *named_exprs(**prob_exprs))


def _simulate_final_positions(pairings: DataFrame) -> DataFrame:
    """Estimate each team's title and last-place probabilities, sharding each edition's runs."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def simulate_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by(
            [("home_team_id", "ascending"), ("away_team_id", "ascending")]
        )
        home_ids = rows["home_team_id"].to_numpy()
        away_ids = rows["away_team_id"].to_numpy()
        teams, team_indices = np.unique([home_ids, away_ids], return_inverse=True)
        played = np.column_stack([rows[outcome] for outcome in OUTCOMES])
        probs = np.column_stack([rows[f"p_{outcome}"] for outcome in OUTCOMES])
        unplayed = rows["open"].to_numpy()
        # Encode points and wins in a single sort key, where one point outweighs any win count.
        point_weight = played.sum() + unplayed.sum() + 1
        outcome_scores = np.array(
            [
                [3 * point_weight + 1, point_weight, 0],
                [0, point_weight, 3 * point_weight + 1],
            ]
        )
        rng = np.random.default_rng(rows["seed"][0].as_py())
        shares = np.zeros((2, len(teams)))
        batch_size = max(_MAX_CELLS_PER_BATCH // len(teams), 1)
        for offset in range(0, RUNS_PER_LOT, batch_size):
            standings = np.zeros(
                (len(teams), min(batch_size, RUNS_PER_LOT - offset)), np.int64
            )
            for pair, results, remaining, pair_probs in zip(
                team_indices.T, played, unplayed, probs, strict=True
            ):
                sampled = rng.multinomial(
                    remaining, pair_probs, standings.shape[1] if remaining else 1
                )
                standings[pair] += outcome_scores @ (results + sampled).T
            for position, score in enumerate(
                (standings.max(axis=0), standings.min(axis=0))
            ):
                position_mask = standings == score
                shares[position] += (position_mask / position_mask.sum(axis=0)).sum(
                    axis=1
                )
        edition = {name: pa.repeat(rows[name][0], len(teams)) for name in EDITION_KEY}
        return pa.table(
            {**edition, "team_id": teams, "firsts": shares[0], "lasts": shares[1]}
        )

    shards = pairings.selectExpr("*", f"explode(sequence(1, {LOTS})) AS lot")
    seeded = shards.selectExpr(
        "*", f"xxhash64({', '.join(EDITION_KEY)}, lot) >>> 1 AS seed"
    )
    schema = "tournament_id long, match_season_year int, team_id long, firsts double, lasts double"
    prob_template = f"round(sum({{}}) / {LOTS * RUNS_PER_LOT}, 12)"
    return (
        seeded.groupBy(*EDITION_KEY, "lot")
        .applyInArrow(simulate_shard, schema)
        .groupBy(*EDITION_KEY, "team_id")
        .agg(
            *named_exprs(title_probability=prob_template.format("firsts")),
            *named_exprs(last_place_probability=prob_template.format("lasts")),
        )
    )


def season_title_odds(spark: SparkSession, source: str) -> DataFrame:
    """Forecast expected points and title and last-place probabilities for unfinished seasons."""
    return simulate_title_odds(read_table(spark, source, "silver_matches"))
