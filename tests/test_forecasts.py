"""Tests that models beat baselines on held-out rows, avoid data leakage and handle missing data."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pytest

from tests.support.tables import (
    assert_same_rows,
    query_duckdb,
    make_match,
    read_rows,
    collect_sorted_rows,
    write_source,
)
from touchline.forecasts.in_play import (
    in_play_win_probability,
    estimate_state_probabilities,
)
from touchline.forecasts.player_models import (
    player_profile_clusters,
    player_weight_imputation,
)
from touchline.forecasts.pre_match import match_goals_forecast, match_outcome_forecast
from touchline.operators.frames import create_small_dataframe

PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
SHARE_COLUMNS = ["goal_share", "assist_share", "card_share", "off_share", "on_share"]


@pytest.fixture(scope="module")
def results(large_sample):
    """Return completed matches by ID; ``result`` is the outcome's index in ``PROBABILITY_COLUMNS``."""
    return query_duckdb(
        large_sample,
        """SELECT match_id, match_season_year < 2023 AS is_training, home_team_goals AS home,
                  away_team_goals AS away, 1 - sign(home - away) AS result
           FROM silver_matches
           WHERE is_finished AND result IS NOT NULL AND is_training IS NOT NULL""",
    ).df()


def assert_reported_metrics(warehouse, job, model_metric, baseline_metric):
    report_df = warehouse.read(f"model_quality/{job.__name__}")
    assert collect_sorted_rows(report_df, "model", "baseline") == [
        pytest.approx((model_metric, baseline_metric), rel=1e-3)
    ]


@pytest.mark.parametrize(
    ("job", "bound"), [(match_outcome_forecast, 0.99), (in_play_win_probability, 0.8)]
)
def test_log_loss_beats_class_prior_baseline(
    spark, warehouse, large_sample, results, job, bound
):
    test_pdf = (
        job(spark, large_sample, warehouse.path)
        .toPandas()
        .merge(results, on="match_id")
    )
    class_priors = results[results["is_training"]]["result"].value_counts(
        normalize=True
    )
    model_loss = -np.log(
        test_pdf[PROBABILITY_COLUMNS].to_numpy()[test_pdf.index, test_pdf["result"]]
    ).mean()
    baseline_loss = -np.log(test_pdf["result"].map(class_priors)).mean()
    assert len(test_pdf) == (~results["is_training"]).sum()
    assert model_loss <= bound * baseline_loss
    assert_reported_metrics(warehouse, job, model_loss, baseline_loss)


def test_expected_goals_beat_home_away_mean_baseline(
    spark, warehouse, large_sample, results
):
    forecast_df = match_goals_forecast(spark, large_sample, warehouse.path)
    test_pdf = forecast_df.where("goals IS NOT NULL").toPandas()
    goals = test_pdf["goals"]
    mean_goals = results[results["is_training"]][["home", "away"]].mean()

    def poisson_deviance(predicted):
        return (
            2
            * (
                goals * np.log(goals.clip(lower=1) / predicted) - goals + predicted
            ).mean()
        )

    model_deviance = poisson_deviance(test_pdf["expected_goals"])
    baseline_deviance = poisson_deviance(test_pdf["side"].map(mean_goals))
    assert model_deviance <= 0.98 * baseline_deviance
    assert_reported_metrics(
        warehouse, match_goals_forecast, model_deviance, baseline_deviance
    )


def test_predicted_weights_beat_mean_baseline(spark, warehouse, large_sample):
    players_pdf = player_weight_imputation(
        spark, large_sample, warehouse.path
    ).toPandas()
    train_pdf, test_pdf = (
        players_pdf[players_pdf["split"] == split] for split in ("train", "test")
    )

    def rmse(predicted):
        return np.sqrt(((test_pdf["known_weight_kg"] - predicted) ** 2).mean())

    model_rmse = rmse(test_pdf["predicted_weight_kg"])
    baseline_rmse = rmse(train_pdf["known_weight_kg"].mean())
    assert model_rmse <= 0.7 * baseline_rmse
    assert_reported_metrics(
        warehouse, player_weight_imputation, model_rmse, baseline_rmse
    )


def test_clusters_are_compact_and_independent_of_input_layout(spark, sample, tmp_path):
    clustered_df = player_profile_clusters(spark, sample)
    players_pdf = clustered_df.toPandas()
    features = players_pdf[SHARE_COLUMNS].to_numpy()
    labels = players_pdf["cluster_no"].to_numpy()
    centroids = players_pdf.groupby("cluster_no")[SHARE_COLUMNS].mean().to_numpy()
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (
        squared_distances[players_pdf.index, labels].sum()
        <= 0.25 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    reordered_source = write_source(
        tmp_path, 5, silver_events=read_rows(sample, "silver_events")[::-1]
    )
    assert collect_sorted_rows(
        player_profile_clusters(spark, reordered_source)
    ) == collect_sorted_rows(clustered_df)


def test_action_shares_count_each_event_once(spark, awkward):
    expected = query_duckdb(
        awkward,
        """WITH events AS (
               SELECT DISTINCT *, event_type = 'Goal'
                   AND coalesce(event_detail, '') NOT IN ('Missed Penalty', 'Own Goal') AS scored
               FROM silver_events
           ), actions(id, kind) AS (
               SELECT player_id, 1 FROM events WHERE scored
               UNION ALL SELECT assist_player_id, 2 FROM events WHERE scored
               UNION ALL SELECT player_id, 3 FROM events WHERE event_type = 'Card'
               UNION ALL SELECT player_id, 4 FROM events WHERE event_type = 'Subst'
               UNION ALL SELECT assist_player_id, 5 FROM events WHERE event_type = 'Subst')
           SELECT id, count(*), avg((kind = 1)::INT), avg((kind = 2)::INT), avg((kind = 3)::INT),
                  avg((kind = 4)::INT), avg((kind = 5)::INT)
           FROM actions WHERE id <> '0' GROUP BY id HAVING count(*) >= 10""",
    )
    shares_df = player_profile_clusters(spark, awkward).drop("cluster_no")
    assert_same_rows(collect_sorted_rows(shares_df), expected.fetchall())


def test_score_at_minute_60_is_derived_from_events(spark, awkward):
    expected = query_duckdb(
        awkward,
        """SELECT match_id, count(DISTINCT event_sk) FILTER (team_id = home_team_id),
                  count(DISTINCT event_sk) FILTER (team_id = away_team_id)
           FROM silver_matches
           LEFT JOIN silver_events ON match_id = match_src_id AND minute <= 60
                AND event_type = 'Goal' AND coalesce(event_detail, '') <> 'Missed Penalty'
           WHERE is_finished AND home_team_goals + away_team_goals IS NOT NULL
             AND match_season_year >= 2023
           GROUP BY match_id""",
    )
    scores_df = in_play_win_probability(spark, awkward).drop(*PROBABILITY_COLUMNS)
    assert_same_rows(collect_sorted_rows(scores_df), expected.fetchall())


@pytest.fixture(scope="module")
def other_future(awkward, tmp_path_factory):
    """Copy the ``awkward`` edge-case tables, altering all held-out data to detect leakage."""
    matches, events, players = (
        read_rows(awkward, f"silver_{name}")
        for name in ("matches", "events", "players")
    )
    held_out_matches = {
        row["match_id"]: row
        for row in matches
        if (row["match_season_year"] or 0) >= 2023
    }
    for row in held_out_matches.values():
        row.update(
            {
                name: 9
                for name in row
                if name.endswith("goals") and row[name] is not None
            }
        )
    for row in players:
        if (
            md5(str(row["player_id"]).encode()).hexdigest() < "3"
            and row["player_weight_kg"]
        ):
            row["player_weight_kg"] += 40
    observed_events = [
        row
        for row in events
        if row["match_src_id"] not in held_out_matches or (row["minute"] or 0) <= 60
    ]
    source_dir = tmp_path_factory.mktemp("future")
    return write_source(
        source_dir,
        silver_matches=matches,
        silver_events=observed_events,
        silver_players=players,
    )


HAS_VALID_PROBABILITIES = (
    "least(p_home, p_draw, p_away) > 0 AND abs(p_home + p_draw + p_away - 1) < 1e-9"
)


@pytest.mark.parametrize(
    ("job", "truth", "is_sound"),
    [
        (match_outcome_forecast, ["outcome"], HAS_VALID_PROBABILITIES),
        (in_play_win_probability, [], HAS_VALID_PROBABILITIES),
        (match_goals_forecast, ["goals"], "expected_goals BETWEEN 0.01 AND 20"),
        (
            player_weight_imputation,
            ["known_weight_kg"],
            "predicted_weight_kg BETWEEN 40 AND 150",
        ),
    ],
)
def test_predictions_are_valid_and_free_of_data_leakage(
    spark, awkward, other_future, job, truth, is_sound
):
    predictions_df = job(spark, awkward).drop(*truth)
    assert set(collect_sorted_rows(predictions_df, is_sound)) == {(True,)}
    assert_same_rows(
        collect_sorted_rows(job(spark, other_future).drop(*truth)),
        collect_sorted_rows(predictions_df),
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    source = write_source(
        tmp_path, silver_matches=[make_match(1)], silver_players=[{"player_id": "1"}]
    )
    for job in (match_outcome_forecast, in_play_win_probability):
        assert_same_rows(
            collect_sorted_rows(job(spark, source), *PROBABILITY_COLUMNS),
            [(1 / 3, 1 / 3, 1 / 3)],
        )
    assert collect_sorted_rows(
        match_goals_forecast(spark, source), "expected_goals"
    ) == [(1.0,), (1.0,)]
    assert collect_sorted_rows(player_weight_imputation(spark, source)) == [
        ("1", "fill", None, 75.0)
    ]
    assert collect_sorted_rows(player_profile_clusters(spark, source)) == []


def test_high_score_forecasts_are_not_truncated(spark, tmp_path):
    history = [
        make_match(match_id, score=(30, 27), match_season_year=2022)
        for match_id in range(1, 9)
    ]
    source = write_source(tmp_path, silver_matches=[*history, make_match(9)])
    goals = collect_sorted_rows(match_goals_forecast(spark, source), "expected_goals")
    assert np.ravel(goals) == pytest.approx([27, 30])
    home_pmf, away_pmf = (
        np.cumprod([np.exp(-rate), *rate / np.arange(1, 150)]) for rate in (30, 27)
    )
    joint_pmf = np.outer(home_pmf, away_pmf)
    expected = (
        np.tril(joint_pmf, -1).sum(),
        np.trace(joint_pmf),
        np.triu(joint_pmf, 1).sum(),
    )
    assert collect_sorted_rows(
        match_outcome_forecast(spark, source), *PROBABILITY_COLUMNS
    ) == [pytest.approx(expected, 1e-5)]


def test_large_leads_get_separate_probability_estimates(spark):
    train_rows = [(3, 0, True, "draw")] * 50 + [(5, 0, True, "home")] * 50
    schema = "lead int, red_lead int, has_events boolean, outcome string"
    train_df = create_small_dataframe(spark, train_rows, schema)
    probabilities_df = estimate_state_probabilities(
        train_df, train_df.withColumn("lead", train_df["lead"] + 2)
    )
    p_lead_3, p_lead_5, p_unseen_lead = (
        p_home for _, p_home in collect_sorted_rows(probabilities_df, "lead", "p_home")
    )
    assert p_lead_3 < 0.1 < p_unseen_lead < 0.9 < p_lead_5
