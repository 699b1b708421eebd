"""In-play outcome probabilities, given the match state after 60 minutes.

A state is the goal lead and the red-card difference. There are few states and many matches, so
probabilities are estimated from training frequencies. Rare states are smoothed toward all states
with the same lead, and rare leads toward all leads held by the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics.events import count_events_by_team, with_match_columns
from touchline.forecasts.pre_match import FIRST_FORECAST_SEASON
from touchline.forecasts.scoring import (
    OUTCOMES,
    log_loss,
    outcome_baseline,
    publish_with_metrics,
)
from touchline.functions.expressions import named_exprs
from touchline.functions.football import IS_COMPLETE, IS_GOAL, IS_RED_CARD, OUTCOME_SQL
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_tables
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

CUTOFF_MINUTE = 60
# Prior weights, as match pseudo-counts, for smoothing a state toward all states with the same lead,
# and a lead toward all leads held by the same side.
PRIOR_MATCHES = 30
LEAD_PRIOR_MATCHES = 3

_STATE_COLUMNS = ["lead", "red_lead", "has_events"]


def build_match_states(
    matches: DataFrame, events: DataFrame, cutoff_minute: int
) -> DataFrame:
    """Return each completed match with its outcome and its state at ``cutoff_minute``."""
    completed_matches = matches.where(
        f"{IS_COMPLETE} AND match_season_year IS NOT NULL"
    )
    event_counts = count_events_by_team(
        events.where(f"minute <= {cutoff_minute}"), goals=IS_GOAL, reds=IS_RED_CARD
    )
    match_totals = (
        with_match_columns(
            event_counts, completed_matches, "home_team_id", "away_team_id"
        )
        .groupBy("match_id")
        .agg(
            *named_exprs(
                home="sum(if(team_id = home_team_id, goals, 0))",
                away="sum(if(team_id = away_team_id, goals, 0))",
                reds="sum(decode(team_id, home_team_id, reds, away_team_id, -reds))",
            )
        )
    )
    return completed_matches.join(match_totals, "match_id", "left").selectExpr(
        "match_id",
        "match_season_year",
        f"{OUTCOME_SQL} AS outcome",
        "coalesce(home, 0) AS home_score",
        "coalesce(away, 0) AS away_score",
        "coalesce(home - away, 0) AS lead",
        "int(sign(coalesce(reds, 0))) AS red_lead",
        "home IS NOT NULL AS has_events",
    )


def estimate_state_probabilities(
    training_states: DataFrame, forecast_states: DataFrame
) -> DataFrame:
    """Estimate outcome probabilities per state, including forecast states unseen in training."""
    outcome_counts = (
        training_states.select(*_STATE_COLUMNS, "outcome")
        .unionByName(forecast_states.select(*_STATE_COLUMNS), allowMissingColumns=True)
        .groupBy(*_STATE_COLUMNS)
        .agg(
            *named_exprs(
                n="count(outcome)",
                **{o: f"count_if(outcome = '{o}')" for o in OUTCOMES},
            )
        )
    )

    def build_probability_sql(outcome: str) -> str:
        side_window = "OVER (PARTITION BY sign(lead))"
        lead_window = "OVER (PARTITION BY lead)"
        side_prior = f"(sum({outcome}) {side_window} + 1) / (sum(n) {side_window} + {len(OUTCOMES)})"
        lead_prior = f"""(sum({outcome}) {lead_window} + {LEAD_PRIOR_MATCHES} * {side_prior})
            / (sum(n) {lead_window} + {LEAD_PRIOR_MATCHES})"""
        return f"({outcome} + {PRIOR_MATCHES} * {lead_prior}) / (n + {PRIOR_MATCHES}) AS p_{outcome}"

    return outcome_counts.selectExpr(
        *_STATE_COLUMNS, *map(build_probability_sql, OUTCOMES)
    )


def predict_in_play_probabilities(
    matches: DataFrame,
    events: DataFrame,
    cutoff_minute: int = CUTOFF_MINUTE,
    first_season: int = FIRST_FORECAST_SEASON,
) -> DataFrame:
    """Score completed matches from ``first_season`` onward, training on earlier seasons."""
    states = materialize(build_match_states(matches, events, cutoff_minute))
    training_states = states.where(f"match_season_year < {first_season}")
    forecast_states = states.where(f"match_season_year >= {first_season}")
    state_probabilities = estimate_state_probabilities(training_states, forecast_states)
    predictions = lookup_join(
        forecast_states, state_probabilities, _STATE_COLUMNS
    ).drop("match_season_year", *_STATE_COLUMNS)
    return predictions.selectExpr("*", *outcome_baseline(training_states))


def in_play_win_probability(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Predict outcome probabilities after 60 minutes of play for matches from 2023 onward."""
    return publish_with_metrics(
        Warehouse(spark, warehouse),
        "in_play_win_probability",
        predict_in_play_probabilities(
            *read_tables(spark, source, "silver_matches", "silver_events")
        ),
        held_out="outcome IS NOT NULL",
        measure="mean log loss",
        model=log_loss("p_"),
        baseline=log_loss("baseline_"),
    ).drop("outcome")
