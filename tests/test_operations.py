"""Tests for the shuffles used to join and cluster the event fact table."""

from __future__ import annotations

import re

import pytest
from tests.support.tables import (
    day,
    event,
    make_match,
    get_physical_plan,
)
from touchline.gold import facts
from touchline.gold.jobs import read_updates
from touchline.sources.inputs import read_silver

TABLES = {
    "silver_matches": [make_match(1)],
    "silver_events": [event(1)],
    "silver_teams": [{"team_id": 1}],
    "match_updates": [make_match(2), make_match(1, score=(5, 0))],
    "event_updates": [event(2, match_id=2, ingestion_date=day(2))],
}


def test_events_are_shuffled_once_to_join_and_once_to_cluster(at_scale, sample):
    silver_tables = read_silver(at_scale, sample)
    fact_df = facts.event_fact(
        silver_tables["silver_events"],
        facts.match_fact(silver_tables["silver_matches"]),
    )
    exchanges = re.findall(r"Exchange (\w+)partitioning", get_physical_plan(fact_df))
    assert exchanges == ["range", "hash", "hash"]
