"""Spark ML models for player profile clustering and weight imputation."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from touchline.analytics.events import distinct_events
from touchline.forecasts.scoring import publish_with_metrics
from touchline.functions.expressions import named_exprs
from touchline.functions.football import (
    IS_CARD,
    IS_SCORED_GOAL,
    IS_SUBSTITUTION,
    is_identified,
)
from touchline.gold.dimensions import get_latest_player_snapshots
from touchline.session import run_concurrently
from touchline.sources.inputs import read_table
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

NUM_CLUSTERS = 5
MIN_ACTIONS = 10
# k-means can converge to a poor local optimum, so fit several fixed seeds and keep the best model.
KMEANS_SEEDS = (1, 2, 3, 4)
_PLAYERS_PER_TASK = 50_000

PLAUSIBLE_KG = (40, 150)
PLAUSIBLE_CM = (140, 220)
PLAUSIBLE_AGE = (14, 50)
DEFAULT_WEIGHT_KG = 75.0

_ACTIONS = ("goal", "assist", "card", "off", "on")
_SHARE_COLUMNS = [f"{action}_share" for action in _ACTIONS]


def compute_action_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each action type per player with at least ``MIN_ACTIONS`` actions."""
    action_events = distinct_events(
        events.where(f"{IS_SCORED_GOAL} OR {IS_CARD} OR {IS_SUBSTITUTION}"),
        "player_id",
        "assist_player_id",
        "event_type",
    )
    actions = action_events.selectExpr(
        """stack(2, player_id, decode(event_type, 'Goal', 'goal', 'Card', 'card', 'Subst', 'off'),
                    assist_player_id, decode(event_type, 'Goal', 'assist', 'Subst', 'on'))
           AS (player_id, action)"""
    ).where(f"action IS NOT NULL AND {is_identified()}")
    share_exprs = {
        f"{action}_share": f"count_if(action = '{action}') / count(*)"
        for action in _ACTIONS
    }
    action_shares = actions.groupBy("player_id").agg(
        *named_exprs(action_count="count(*)", **share_exprs)
    )
    return action_shares.where(f"action_count >= {MIN_ACTIONS}")


def assign_player_clusters(action_shares: DataFrame) -> DataFrame:
    """Add ``cluster_no``, the player's k-means cluster based on the five action shares.

    k-means sampling depends on row position, so the input is first partitioned and sorted
    deterministically. This makes the assignments reproducible on any Spark cluster.
    """
    action_shares = materialize(action_shares)
    player_count = action_shares.count()
    if not player_count:
        return action_shares.withColumn("cluster_no", lit(0))
    features = action_shares.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    repartitioned = features.repartition(
        ceil(player_count / _PLAYERS_PER_TASK), "player_id"
    )
    training = repartitioned.sortWithinPartitions("player_id").select("features")

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_CLUSTERS, seed=seed, maxIter=50, predictionCol="cluster_no"
        ).fit(training)

    models = run_concurrently(
        action_shares.sparkSession, (partial(fit_kmeans, seed) for seed in KMEANS_SEEDS)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(features).drop("features")


def impute_weights(players: DataFrame) -> DataFrame:
    """Predict each player's weight from height and age, and assign a train, test or fill split.

    Missing or out-of-range heights and ages are imputed with typical values and given a missing
    indicator, so the regression learns to handle them. Test players are excluded from training.
    """
    latest_snapshots = get_latest_player_snapshots(
        players, ["player_name", "player_age", "player_height_cm", "player_weight_kg"]
    )
    measurements = latest_snapshots.selectExpr(
        "player_id",
        f"{_null_if_out_of_range('player_weight_kg', PLAUSIBLE_KG)} AS known_weight_kg",
        f"{_null_if_out_of_range('player_height_cm', PLAUSIBLE_CM)} - 180D AS height",
        f"{_null_if_out_of_range('player_age', PLAUSIBLE_AGE)} - 25D AS age",
    )
    model_inputs = materialize(
        measurements.selectExpr(
            "player_id",
            """CASE WHEN known_weight_kg IS NULL THEN 'fill'
                    WHEN left(md5(player_id), 1) <= '2' THEN 'test' ELSE 'train' END AS split""",
            "known_weight_kg",
            """array(coalesce(height, 0), coalesce(height * height / 100, 0),
                     double(height IS NULL), coalesce(age, 0), double(age IS NULL)) AS inputs""",
        )
    )
    df = model_inputs.withColumn("features", array_to_vector("inputs"))
    training = df.where("split = 'train'")
    mean, variance = training.selectExpr(
        "avg(known_weight_kg)", "var_pop(known_weight_kg)"
    ).first()
    mean = DEFAULT_WEIGHT_KG if mean is None else mean
    if variance:
        regression = LinearRegression(
            labelCol="known_weight_kg", regParam=1e-3, solver="normal"
        )
        df = regression.fit(training).transform(df)
    else:
        df = df.withColumn("prediction", lit(mean))
    min_kg, max_kg = PLAUSIBLE_KG
    return df.selectExpr(
        "player_id",
        "split",
        "known_weight_kg",
        f"round(greatest({min_kg}D, least({max_kg}D, prediction)), 4) AS predicted_weight_kg",
        f"{mean!r}D AS baseline_kg",
    )


def _null_if_out_of_range(column: str, bounds: tuple[int, int]) -> str:
    return f"if({column} BETWEEN {bounds[0]} AND {bounds[1]}, {column}, NULL)"


def player_profile_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster players into five profiles by their goal, assist, card and substitution shares."""
    return assign_player_clusters(
        compute_action_shares(read_table(spark, source, "silver_events"))
    )


def player_weight_imputation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Impute missing or out-of-range weights and evaluate the model on held-out players."""
    return publish_with_metrics(
        Warehouse(spark, warehouse),
        "player_weight_imputation",
        impute_weights(read_table(spark, source, "silver_players")),
        held_out="split = 'test'",
        measure="root mean squared error",
        model="sqrt(avg(pow(known_weight_kg - predicted_weight_kg, 2)))",
        baseline="sqrt(avg(pow(known_weight_kg - baseline_kg, 2)))",
    )
