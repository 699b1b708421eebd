"""Tests for upserts, incremental loads by high-water mark and derived table refreshes."""

from __future__ import annotations

import pytest

from tests.support.outages import outage_at
from tests.support.tables import day, get_physical_plan, collect_sorted_rows
from touchline.errors import KeyConstraintError, SchemaMismatchError
from touchline.operators import merging
from touchline.operators.frames import create_small_dataframe
from touchline.sources.warehouse import Warehouse


@pytest.fixture(params=["spark", "at_scale"])
def warehouse(request, tmp_path):
    """Run each test with and without broadcast joins."""
    return Warehouse(request.getfixturevalue(request.param), str(tmp_path))


@pytest.fixture
def versions(warehouse):
    def make_versions_df(*rows):
        dated_rows = [
            (key, value, load_day and day(load_day)) for key, value, load_day in rows
        ]
        schema = "id int, value string, loaded timestamp_ntz"
        return create_small_dataframe(warehouse.spark, dated_rows, schema).coalesce(1)

    return make_versions_df


@pytest.fixture
def table(warehouse, versions):
    target_table = warehouse.table("rows")
    target_table.replace(versions((1, "a", 4), (2, "b", 5)))
    return target_table


def values(table):
    return collect_sorted_rows(table.read(), "id", "value")


def test_upsert_replaces_whole_rows_inserts_and_is_idempotent(table, versions):
    for _ in range(2):
        merging.upsert(table, versions((2, None, 1), (3, "c", 1)), "id")
        assert values(table) == [(1, "a"), (2, None), (3, "c")]


def test_compaction_merges_small_files_from_inserts(table, versions):
    for key in range(3, 7):
        assert merging.upsert(table, versions((key, "c", 6)), "id").rewritten == 0
    assert table.compact() == (0, 5, 1)
    assert len(table.read().inputFiles()) <= 2


def test_upsert_rewrites_only_affected_files(table, versions):
    (unaffected_file,) = table.read().inputFiles()
    merging.upsert(table, versions((3, "c", 6)), "id")
    (affected_file,) = set(table.read().inputFiles()) - {unaffected_file}
    merging.upsert(table, versions((3, "d", 7)), "id")
    assert (
        unaffected_file in table.read().inputFiles()
        and affected_file not in table.read().inputFiles()
    )


@pytest.mark.parametrize("rows", [[(3, "c", 6), (3, "d", 7)], [(None, "c", 6)]])
def test_upsert_rejects_duplicate_or_null_keys(table, versions, rows):
    with pytest.raises(KeyConstraintError):
        merging.upsert(table, versions(*rows), "id")
    assert table.version() == 1


def test_interrupted_upsert_leaves_table_unchanged(table, versions):
    with outage_at(table.name):
        merging.upsert(table, versions((1, "z", 6)), "id")
    assert values(table) == [(1, "a"), (2, "b")]


def test_incremental_load_skips_null_keys_and_rows_not_after_watermark(table, versions):
    skipped_rows = [
        (3, "late", 4),
        (4, "equal", 5),
        (5, "undated", None),
        (None, "keyless", 9),
    ]
    merging.load_incrementally(
        table, versions(*skipped_rows, (1, "x", 6), (1, "y", 7)), "id", "loaded"
    )
    assert values(table) == [(1, "y"), (2, "b")]


def test_empty_table_uses_initial_watermark(versions):
    assert merging.high_water_mark(versions(), "loaded") == merging.INITIAL_WATERMARK


def test_watermark_filter_is_pushed_down(table):
    assert "GreaterThan(loaded" in get_physical_plan(
        merging.filter_after_watermark(table.read(), "loaded", day(4))
    )


@pytest.mark.parametrize(
    ("columns", "offender"),
    [
        (["*", "1 AS extra"], "extra"),
        (["id", "loaded"], "value"),
        (["bigint(id) AS id", "value", "loaded"], "id"),
    ],
)
def test_schema_change_requires_full_refresh(table, versions, columns, offender):
    updates_df = versions((3, "c", 6)).selectExpr(*columns)
    with pytest.raises(SchemaMismatchError, match=f"column {offender} "):
        merging.load_incrementally(table, updates_df, "id", "loaded")
    assert table.version() == 1
    merging.load_incrementally(table, updates_df, "id", "loaded", full_refresh=True)
    assert (table.read().dtypes, collect_sorted_rows(table.read(), "id")) == (
        updates_df.dtypes,
        [(3,)],
    )


def test_incremental_load_accepts_reordered_columns(table, versions):
    updates_df = versions((3, "c", 6)).select("loaded", "value", "id")
    merging.load_incrementally(table, updates_df, "id", "loaded")
    assert values(table) == [(1, "a"), (2, "b"), (3, "c")]


@pytest.mark.parametrize("stopped_at", ["rows", "sizes"])
def test_refresh_removes_emptied_group_when_retried_after_failure(
    warehouse, table, versions, stopped_at
):
    def count_by_value(df):
        return df.groupBy("value").count()

    def refresh():
        merging.upsert_and_refresh(
            table, versions((1, None, 6)), "id", sizes_table, ["value"], count_by_value
        )

    sizes_table = warehouse.table("sizes")
    sizes_table.replace(count_by_value(table.read()))
    with outage_at(stopped_at):
        refresh()
    refresh()
    assert collect_sorted_rows(sizes_table.read()) == [(None, 1), ("b", 1)]


def test_versions_are_compared_by_key_with_null_safe_equality(versions):
    before_df = versions((None, "a", 1), (1, "a", 1), (2, None, 1), (3, "c", 1))
    after_df = versions(
        (None, "a", 1), (1, None, 1), (2, None, 1), (4, "d", 1), (5, "e", 1)
    )
    counts_df = merging.compare_versions(
        {"rows": before_df, "void": versions()},
        {"rows": after_df, "void": versions()},
        {"rows": ["id"], "void": ["id"]},
    )
    assert collect_sorted_rows(counts_df) == [
        ("rows", 4, 5, 2, 1, 1),
        ("void", 0, 0, 0, 0, 0),
    ]
