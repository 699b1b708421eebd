"""Tests for joins, ordered scans, graphs and file layout against pure Python reference results."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_isolated_session,
)
from touchline.operators import graphs
from touchline.operators.dedup import latest_per_key
from touchline.operators.frames import create_small_dataframe
from touchline.operators.joins import lookup_join
from touchline.operators.layout import compute_file_stats, repartition_by_z_order
from touchline.operators.ordered import (
    BLOCK_COLUMN,
    LastNonNull,
    OrderedGroups,
    RecentRows,
    RunningSum,
    rank_within,
)
from touchline.session import MAX_GROUP_ROWS, get_setting


@pytest.fixture(params=["spark", "at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def series():
    """Return (key, step, value) rows with two hot keys (one null) and several small groups."""
    rng = Random(1)
    keys = ["hot"] * 80 + [None] * 40 + [rng.choice("abcdefgh") for _ in range(30)]
    return [
        (key, step, rng.choice([None, None, 1, 2, 5])) for step, key in enumerate(keys)
    ]


def make_series_df(session, series):
    return create_small_dataframe(session, series, "key string, step int, value int")


def test_latest_per_key_keeps_whole_rows_and_orders_nulls_last(spark):
    rows = [("a", None, 9), ("a", 1, 5), ("a", 2, None), (None, None, 3)]
    latest_df = latest_per_key(make_series_df(spark, rows), ["key"], ["step"])
    assert collect_sorted_rows(latest_df) == [(None, None, 3), ("a", 2, None)]


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [(None, None), (0, "zero"), (1, None)]),
        ("left", True, [(None, "null"), (0, "zero"), (1, None)]),
        ("inner", False, [(0, "zero")]),
        ("semi", True, [(None,), (0,)]),
        ("anti", False, [(None,), (1,)]),
    ],
)
def test_lookup_join_matches_null_keys_only_when_enabled(
    session, how, match_nulls, expected
):
    df = create_small_dataframe(session, [(None,), (0,), (1,)], "id int")
    lookup_df = create_small_dataframe(
        session, [(None, "null"), (0, "zero")], "code int, name string"
    )
    assert (
        collect_sorted_rows(
            lookup_join(df, lookup_df, {"id": "code"}, how, match_nulls)
        )
        == expected
    )


def test_lookup_join_allows_aqe_skew_join_between_aggregations_on_join_key(spark):
    skew_session = create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        },
    )
    skewed_df = skew_session.range(100_000).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    lookup_df = (
        skew_session.range(100_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    result_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg({"text": "max", "count": "sum"})
    )
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("backwards", [False, True])
def test_ordered_scans_match_python_reference(session, series, backwards):
    expected = []
    sorted_rows = sorted(
        series, key=lambda row: (row[0] or "", row[1]), reverse=backwards
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        total, last_non_null, recent_steps = 0, None, []
        for _, step, value in group:
            total = total + (value or 0)
            last_non_null = value or last_non_null
            recent_steps = [step, *recent_steps][:9]
            expected.append((step, total, last_non_null, recent_steps))
    scanned = OrderedGroups.of(make_series_df(session, series), ["key"], ["step"]).scan(
        backwards,
        total=RunningSum("coalesce(value, 0)"),
        known=LastNonNull("value"),
        recent=RecentRows(["step"], depth=8),
    )
    assert_same_rows(
        collect_sorted_rows(scanned.rows(), "step", "total", "known", "recent.step"),
        expected,
    )


def test_oversized_groups_are_split_into_blocks_within_row_limit(at_scale, series):
    groups = OrderedGroups.of(make_series_df(at_scale, series), ["key"], ["step"])
    block_sizes = [
        size
        for (size,) in collect_sorted_rows(
            groups.oversized.groupBy(BLOCK_COLUMN).count(), "count"
        )
    ]
    assert sum(block_sizes) == 120 and max(block_sizes) <= get_setting(
        at_scale, MAX_GROUP_ROWS
    )


def test_rank_counts_strictly_greater_values_within_group(session, series):
    expected = [
        (
            key,
            step,
            value,
            1 + sum(k == key and (v or 0) > (value or 0) for k, _, v in series),
        )
        for key, step, value in series
    ]
    ranked_df = rank_within(make_series_df(session, series), ["key"], ["value"], "rank")
    assert_same_rows(collect_sorted_rows(ranked_df), expected)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        (300, 300),
    ]
    components_df = graphs.connected_components(
        spark.range(302).toDF("node"),
        create_small_dataframe(spark, edges, "a bigint, b bigint"),
    )
    expected = [
        (node, 0 if node < 200 else 200 if node < 300 else node) for node in range(302)
    ]
    assert collect_sorted_rows(components_df) == expected


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("d", "a", 1), ("d", "", 3)]
    scores = dict.fromkeys(["a", "b", "c", "d", ""], 1.0)
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in scores
    }
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in scores if not out_weights[node])
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    edges_df = create_small_dataframe(
        spark, edges, "source string, target string, weight bigint"
    )
    assert_same_rows(
        collect_sorted_rows(graphs.page_rank(edges_df, 0.85, 7), "node", "score"),
        scores.items(),
    )


def test_z_order_balances_files_and_enables_data_skipping_on_both_columns(
    spark, warehouse
):
    columns, num_files = ["id", "season"], 64
    df = spark.range(64_000).selectExpr(
        "id * id AS id", "nullif(pmod(hash(id), 17), 16) AS season"
    )
    clustered_df = warehouse.table("clustered").replace(
        repartition_by_z_order(df, columns, num_files)
    )
    file_stats_df = compute_file_stats(clustered_df, columns).cache()
    assert clustered_df.exceptAll(df).isEmpty() and clustered_df.count() == 64_000
    assert file_stats_df.where("row_count BETWEEN 500 AND 2000").count() == num_files
    for column, value in (("id", 30_000**2), ("id", 25), ("season", 0), ("season", 9)):
        assert (
            file_stats_df.where(
                f"{value} BETWEEN min_{column} AND max_{column}"
            ).count()
            < num_files / 3
        )
