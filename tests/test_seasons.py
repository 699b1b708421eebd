"""Tests for simulated season odds against exact enumeration of the remaining match outcomes."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import prod

import pytest

from tests.support.tables import make_df, make_match, collect_sorted_rows
from touchline.forecasts.seasons import season_title_odds, simulate_title_odds

# (home team, away team, home team points)
PLAYED_MATCHES = [(1, 2, 3), (2, 3, 1), (3, 1, 3), (1, 4, 3), (4, 2, 0), (1, 4, 1)]
REMAINING_FIXTURES = [(2, 1), (3, 2), (3, 4), (3, 4), (5, 4)]
SCORES = {3: (1, 0), 1: (0, 0), 0: (0, 1)}


def outcome_probability(home: int, away: int, outcome: int) -> float:
    past_outcomes = [o for h, _, o in PLAYED_MATCHES if h == home] + [
        o for _, a, o in PLAYED_MATCHES if a == away
    ]
    return (1 + past_outcomes.count(outcome)) / (3 + len(past_outcomes))


def compute_exact_odds() -> tuple[Counter, Counter, Counter]:
    expected_points = Counter()
    title_probs = Counter()
    bottom_probs = Counter()
    for outcomes in product(SCORES, repeat=len(REMAINING_FIXTURES)):
        matches = [
            (*pair, outcome)
            for pair, outcome in zip(REMAINING_FIXTURES, outcomes, strict=True)
        ]
        probability, points, wins = (
            prod(outcome_probability(*match) for match in matches),
            Counter(),
            Counter(),
        )
        for home, away, outcome in PLAYED_MATCHES + matches:
            for team, match_points in (
                (home, outcome),
                (away, {3: 0, 1: 1, 0: 3}[outcome]),
            ):
                points[team] += match_points
                wins[team] += match_points == 3
        records = {team: (points[team], wins[team]) for team in points}
        expected_points.update(
            {team: probability * total for team, total in points.items()}
        )
        for position_probs, agg_fn in ((title_probs, max), (bottom_probs, min)):
            tied_teams = [
                team for team in records if records[team] == agg_fn(records.values())
            ]
            position_probs.update(
                dict.fromkeys(tied_teams, probability / len(tied_teams))
            )
    return expected_points, title_probs, bottom_probs


def test_simulated_odds_approximate_exact_odds_regardless_of_partitioning(spark):
    rows = [
        make_match(1, home, away, SCORES[outcome])
        for home, away, outcome in PLAYED_MATCHES
    ]
    rows += [
        make_match(2, *pair, (None, None), match_status="Not Started")
        for pair in REMAINING_FIXTURES
    ]
    rows += [
        make_match(3, 1, 9, (None, None), match_status="Cancelled"),
        make_match(4, tournament_id=11),
    ]
    matches_df = make_df(spark, "silver_matches", rows)
    odds = collect_sorted_rows(
        simulate_title_odds(matches_df).drop("tournament_id", "match_season_year")
    )
    assert [row[:3] for row in odds] == [
        (1, 7, 1),
        (2, 4, 2),
        (3, 4, 3),
        (4, 1, 3),
        (5, 0, 1),
    ]
    expected_points, title_probs, bottom_probs = compute_exact_odds()
    for team, _, _, points, simulated_title, simulated_bottom in odds:
        assert points == pytest.approx(expected_points[team])
        assert (simulated_title, simulated_bottom) == pytest.approx(
            (title_probs[team], bottom_probs[team]), abs=0.02
        )
        assert (simulated_title > 0, simulated_bottom > 0) == (
            title_probs[team] > 0,
            bottom_probs[team] > 0,
        )
    assert [
        row[2:]
        for row in collect_sorted_rows(simulate_title_odds(matches_df.repartition(3)))
    ] == odds


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_probabilities_sum_to_one_per_edition(request, spark, data):
    odds_df = season_title_odds(spark, request.getfixturevalue(data))
    totals = (
        odds_df.groupBy("tournament_id", "match_season_year")
        .sum(*odds_df.columns[-2:])
        .collect()
    )
    assert all(row[2:] == pytest.approx((1, 1)) for row in totals)
    assert totals or data != "sample"
