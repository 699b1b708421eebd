"""Tests for the not_null, unique, accepted_values and relationships data quality rules."""

from __future__ import annotations

import pytest

from tests.support.tables import get_physical_plan, collect_sorted_rows
from touchline.operators.frames import create_small_dataframe
from touchline.quality import rules
from touchline.quality.declared import FOREIGN_KEYS
from touchline.sources.inputs import read_silver

RULES = [
    rules.not_null("child", "code"),
    rules.unique("child", "code"),
    rules.accepted_values("child", "code", ["a", "d'or"]),
    rules.relationships("child", "code", ("parent", "id"), rules.WARN),
    rules.relationships("parent", "id", ("parent", "id")),
]


@pytest.fixture
def tables(spark):
    codes = ["a", "a", "a", "b", "b", "d'or", "null", None, None]
    return {
        "child": create_small_dataframe(
            spark, [(code,) for code in codes], "code string"
        ),
        "parent": create_small_dataframe(
            spark, [("a",), ("a",), ("z",), (None,)], "id string"
        ),
    }


def test_failures_are_counted_per_rule_type_and_nulls_fail_only_not_null(tables):
    results = rules.run_rules(RULES, tables.get)
    assert [(result.failures, result.status) for result in results] == [
        (2, "error"),
        (2, "error"),
        (2, "error"),
        (4, "warn"),
        (0, "pass"),
    ]


def test_failing_values_can_be_listed(tables):
    orphans_df = rules.failing_values([RULES[3]], tables.get)
    assert collect_sorted_rows(orphans_df, "value", "failures") == [
        ("b", 2),
        ("d'or", 1),
        ("null", 1),
    ]


def test_rules_scan_each_table_once_without_joins(spark, sample):
    foreign_key_rules = [
        rule for rule in FOREIGN_KEYS if rule.parent[0] != "known_players"
    ]
    plan = get_physical_plan(
        rules.failing_values(foreign_key_rules, read_silver(spark, sample).get)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        4,
        1,
        0,
    )
