"""Pre-match forecasts from a Poisson model of attack and defence strength.

A team's expected goals are the home or away mean, times its attack factor, times the opponent's
defensive weakness factor, ``leak`` (Maher, "Modelling association football scores", 1982). There
are two factors per team, so they are stored in a DataFrame and fitted with joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.forecasts.scoring import (
    OUTCOMES,
    log_loss,
    outcome_baseline,
    poisson_deviance,
    publish_with_metrics,
)
from touchline.functions.expressions import named_exprs
from touchline.functions.football import IS_COMPLETE, OUTCOME_SQL
from touchline.gold.standings import explode_team_results
from touchline.operators.joins import lookup_join
from touchline.sources.inputs import read_table
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

FIRST_FORECAST_SEASON = 2023

# Weight of a season relative to the following season.
SEASON_DECAY = 0.8
# Pseudo-count added to both observed and expected goals, which shrinks the factors of teams
# with little history towards the average.
PRIOR_GOALS = 12.0
FIT_ITERATIONS = 3

_MIN_RATE = 0.05
_MIN_PROBABILITY = 1e-12
# Goal counts this many standard deviations from the mean have negligible probability.
_NUM_STD_DEVS = 8


@dataclass(frozen=True)
class GoalModel:
    """Per-team factors (team_id, attack, leak) and the mean home and away goals they scale."""

    clubs: DataFrame
    trained_matches: int
    mean_goals: dict[str, float]

    def with_rates(self, matches: DataFrame) -> DataFrame:
        """Add expected goals as ``home_rate`` and ``away_rate``. Unseen teams get factors of 1."""
        for side in ("home", "away"):
            factors = self.clubs.toDF(
                f"{side}_team_id", f"{side}_attack", f"{side}_leak"
            )
            matches = lookup_join(matches, factors, f"{side}_team_id")
        return matches.selectExpr(
            "*",
            *(
                f"""greatest({_MIN_RATE}D, {self.mean_goals[side]!r}D
                    * coalesce({side}_attack, 1) * coalesce({opponent}_leak, 1)) AS {side}_rate"""
                for side, opponent in (("home", "away"), ("away", "home"))
            ),
        )


def fit_goal_model(
    matches: DataFrame, before_season: int = FIRST_FORECAST_SEASON
) -> GoalModel:
    """Fit the model on completed matches from seasons before ``before_season``."""
    training = _filter_training_matches(matches, before_season)
    stats = training.selectExpr(
        "count(*) AS matches",
        "avg(home_team_goals) AS home_goals",
        "avg(away_team_goals) AS away_goals",
    ).first()
    match_count = stats["matches"]
    mean_goals = {
        side: max(stats[f"{side}_goals"], _MIN_RATE) if match_count else 1.0
        for side in ("home", "away")
    }
    return GoalModel(
        _fit_factors(training, mean_goals, before_season), match_count, mean_goals
    )


def _fit_factors(
    training: DataFrame, mean_goals: dict[str, float], before_season: int
) -> DataFrame:
    """Iteratively fit each factor as observed over expected goals, given the opponents' factors."""
    weight = f"pow({SEASON_DECAY}, {before_season - 1}D - match_season_year)"
    home_mean, away_mean = (f"{mean_goals[side]!r}D" for side in ("home", "away"))
    head_to_head = materialize(
        explode_team_results(training, "match_season_year")
        .where("team_id IS NOT NULL")
        .groupBy("team_id", "opponent_id")
        .agg(
            *named_exprs(
                scored=f"sum({weight} * greatest(0, goals_scored))",
                conceded=f"sum({weight} * greatest(0, goals_conceded))",
                usual_for=f"sum({weight} * if(side = 'home', {home_mean}, {away_mean}))",
                usual_against=f"sum({weight} * if(side = 'home', {away_mean}, {home_mean}))",
            )
        )
    )

    def factor_sql(observed: str, expected: str) -> str:
        # Round so that floating-point summation order does not affect the forecast.
        return f"round((sum({observed}) + {PRIOR_GOALS}D) / (sum({expected}) + {PRIOR_GOALS}D), 8)"

    team_factors = head_to_head.groupBy("team_id").agg(
        *named_exprs(
            attack=factor_sql("scored", "usual_for"),
            leak=factor_sql("conceded", "usual_against"),
        )
    )
    for _ in range(FIT_ITERATIONS - 1):
        team_factors = (
            lookup_join(head_to_head, team_factors, {"opponent_id": "team_id"})
            .groupBy("team_id")
            .agg(
                *named_exprs(
                    attack=factor_sql("scored", "usual_for * coalesce(leak, 1)"),
                    leak=factor_sql("conceded", "usual_against * coalesce(attack, 1)"),
                )
            )
        )
    return materialize(team_factors)


def expected_goals(model: GoalModel, fixtures: DataFrame) -> DataFrame:
    """Return expected goals per match and side, with actual goals for completed matches."""
    stack_args = ", ".join(
        f"""'{side}', {side}_team_id, if({IS_COMPLETE}, {side}_team_goals, NULL), {side}_rate,
            {model.mean_goals[side]!r}D"""
        for side in ("home", "away")
    )
    return model.with_rates(fixtures).selectExpr(
        "match_id",
        f"stack(2, {stack_args}) AS (side, team_id, goals, expected_goals, baseline_goals)",
    )


def predict_outcome_probabilities(model: GoalModel, fixtures: DataFrame) -> DataFrame:
    """Return home win, draw and away win probabilities per match from the two Poisson rates.

    The sum covers the weaker side's plausible goal counts, with no fixed upper limit.
    """

    def poisson_pmf(rate: str) -> str:
        # Use Stirling's series where the factorial would overflow 64 bits.
        log_factorial = """if(goals <= 20, ln(factorial(int(goals))),
            (goals + 0.5D) * ln(goals) - goals + ln(2 * pi()) / 2 + 1 / (12D * goals))"""
        return f"exp(goals * ln({rate}) - {rate} - {log_factorial})"

    half_width = f"{_NUM_STD_DEVS} * (sqrt(weak) + 1)"
    weaker_side_sql = f"""aggregate(
        sequence(greatest(0, floor(weak - {half_width})), ceil(weak + {half_width})),
        struct(0D AS wins, 0D AS draws, 0D AS other_below),
        (so_far, goals) -> struct(
            so_far.wins + {poisson_pmf("weak")} * so_far.other_below AS wins,
            so_far.draws + {poisson_pmf("weak")} * {poisson_pmf("strong")} AS draws,
            so_far.other_below + {poisson_pmf("strong")} AS other_below))"""
    win_prob = "weaker.wins"
    loss_prob = "1 - weaker.wins - weaker.draws"
    outcomes = {
        "home": f"if(home_rate <= away_rate, {win_prob}, {loss_prob})",
        "draw": "weaker.draws",
        "away": f"if(home_rate <= away_rate, {loss_prob}, {win_prob})",
    }
    rates = named_exprs(
        weak="least(home_rate, away_rate)", strong="greatest(home_rate, away_rate)"
    )
    weights = (
        model.with_rates(fixtures)
        .select("*", *rates)
        .selectExpr("*", f"{weaker_side_sql} AS weaker")
        .selectExpr(
            "match_id",
            f"if({IS_COMPLETE}, {OUTCOME_SQL}, NULL) AS outcome",
            *(
                f"greatest({_MIN_PROBABILITY}D, {sql}) AS {name}"
                for name, sql in outcomes.items()
            ),
        )
    )
    prob_template = "{} / (home + draw + away)" if model.trained_matches else "1 / 3"
    prob_exprs = (
        f"{prob_template.format(outcome)} AS p_{outcome}" for outcome in OUTCOMES
    )
    return weights.selectExpr("match_id", *prob_exprs, "outcome")


def match_goals_forecast(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Train on seasons before 2023 and predict each side's expected goals in later matches."""
    matches = read_table(spark, source, "silver_matches")
    return publish_with_metrics(
        Warehouse(spark, warehouse),
        "match_goals_forecast",
        expected_goals(fit_goal_model(matches), _filter_forecast_matches(matches)),
        held_out="goals IS NOT NULL",
        measure="mean Poisson deviance",
        model=poisson_deviance("expected_goals"),
        baseline=poisson_deviance("baseline_goals"),
    )


def match_outcome_forecast(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Train on seasons before 2023 and predict outcome probabilities for later matches."""
    matches = read_table(spark, source, "silver_matches")
    predictions = predict_outcome_probabilities(
        fit_goal_model(matches), _filter_forecast_matches(matches)
    )
    baseline = outcome_baseline(
        _filter_training_matches(matches).selectExpr(f"{OUTCOME_SQL} AS outcome")
    )
    return publish_with_metrics(
        Warehouse(spark, warehouse),
        "match_outcome_forecast",
        predictions.selectExpr("*", *baseline),
        held_out="outcome IS NOT NULL",
        measure="mean log loss",
        model=log_loss("p_"),
        baseline=log_loss("baseline_"),
    )


def _filter_training_matches(
    matches: DataFrame, before_season: int = FIRST_FORECAST_SEASON
) -> DataFrame:
    return matches.where(f"{IS_COMPLETE} AND match_season_year < {before_season}")


def _filter_forecast_matches(matches: DataFrame) -> DataFrame:
    return matches.where(f"match_season_year >= {FIRST_FORECAST_SEASON}")
