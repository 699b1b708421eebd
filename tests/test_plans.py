"""Tests for the physical plan properties that determine how the reports scale."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.support.tables import get_physical_plan, create_isolated_session
from touchline.analytics import champions, match_flow, players, results, tables
from touchline.catalog import JOBS

REPORTS = [
    name
    for name, job in JOBS.items()
    if inspect.getmodule(job) in (champions, match_flow, players, results, tables)
    and "warehouse" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def plan(spark, sample):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    session = create_isolated_session(spark, settings)
    return lambda job_name: get_physical_plan(JOBS[job_name](session, sample))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_unscalable_operators_and_comments_column(plan, name):
    forbidden_pattern = (
        "Broadcast|CartesianProduct|SinglePartition|EvalPython|InPandas|comments"
    )
    assert re.findall(forbidden_pattern, plan(name)) == []


def test_event_filters_are_pushed_down(plan):
    assert "EqualTo(event_type,Goal)" in plan("top_scorers")


def test_home_and_away_results_use_single_scan(plan):
    assert plan("league_table_home_away").count("FileScan") == 1


def test_appearances_are_semi_joined_to_suspensions_before_deduplication(plan):
    operators = re.findall("HashAggregate|LeftSemi|stack", plan("player_suspensions"))
    assert operators[-2:] == ["LeftSemi", "stack"]
