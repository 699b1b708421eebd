"""Tests that jobs on large tables avoid unnecessary shuffles and keep partition sizes bounded."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from tests.support.outages import outage_at
from tests.support.tables import (
    assert_same_rows,
    day,
    query_duckdb,
    event,
    make_match,
    get_physical_plan,
    collect_sorted_rows,
    create_isolated_session,
    write_source,
)
from touchline.catalog import JOBS
from touchline.gold import facts
from touchline.gold.jobs import open_star_schema
from touchline.operators import merging
from touchline.operators.frames import create_small_dataframe
from touchline.operators.layout import compute_file_stats
from touchline.quality import rules
from touchline.session import ROWS_PER_TASK, SMALL_FILE_BYTES
from touchline.sources.views import CatalogView
from touchline.sources.warehouse import Table, Warehouse
from touchline.specs import render_spec_sql


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that treats every file as large and splits 400 rows into 20 tasks."""
    conf = {
        ROWS_PER_TASK: 20,
        SMALL_FILE_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_isolated_session(spark, conf)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a source of 40 matches, each with ten events and one event update."""
    return write_source(
        tmp_path_factory.mktemp("large"),
        silver_matches=[
            make_match(n, match_season_year=2015 + n // 4) for n in range(40)
        ],
        silver_events=[event(n, n // 10) for n in range(400)],
        match_updates=[make_match(3, match_season_year=2024)],
        event_updates=[
            event(10 * n, n, minute=11, ingestion_date=day(2)) for n in range(40)
        ],
    )


@pytest.fixture
def written():
    """Capture the physical plan of each written DataFrame, grouped by table name."""
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table, df):
        plans.setdefault(table.name, []).append(get_physical_plan(df))
        return original_write(table, df)

    with patch.object(Table, "_write", capture_plan_and_write):
        yield plans


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+partitioning.*)", plan)


def assert_matches_reference(session, source: str, job_name: str):
    result_df = JOBS[job_name](session, source)
    assert_same_rows(
        collect_sorted_rows(result_df),
        query_duckdb(source, render_spec_sql(job_name)).fetchall(),
    )
    return result_df


def test_upsert_rewrites_large_files_individually_in_bounded_batches(
    session, tmp_path, written
):
    table = Warehouse(session, str(tmp_path)).table("rows")
    table.replace(
        session.range(0, 400, 1, 40).selectExpr("id", "0 AS n"), clustered_by=["id"]
    )
    merging.upsert(table, session.range(0, 410, 10).selectExpr("id", "1 AS n"), "id")
    assert collect_sorted_rows(table.read()) == [
        (n, int(n % 10 == 0)) for n in range(401)
    ]
    id_ranges = collect_sorted_rows(
        compute_file_stats(table.read().where("n = 0"), ["id"]), "min_id", "max_id"
    )
    assert id_ranges == [(n + 1, n + 9) for n in range(0, 400, 10)]
    assert [find_shuffles(plan) for plan in written["rows"][2:]] == [[], []]
    assert all(file.endswith(".zstd.parquet") for file in table.read().inputFiles())


def test_replace_groups_handles_null_keys_and_groups_too_large_to_broadcast(
    session, tmp_path
):
    table = Warehouse(session, str(tmp_path)).table("rows")
    df = session.range(0, 100, 1, 2).selectExpr("nullif(greatest(id, 40), 70) AS part")
    groups_df = table.replace(df).where("part IS NULL OR part = 40").distinct()
    merging.replace_groups(table, groups_df, groups_df.where("false"))
    assert collect_sorted_rows(table.read()) == [
        (n,) for n in range(41, 100) if n != 70
    ]


@pytest.mark.parametrize(
    ("values", "failures", "passes"), [(9, 0, [True]), (6, 2, [True, False])]
)
def test_unique_rule_shuffles_full_keys_only_on_duplicate_hashes(
    session, values, failures, passes
):
    df = session.range(9).selectExpr(f"md5(string(nullif(id % {values}, 0))) AS key")
    with patch.object(rules, "failing_values", wraps=rules.failing_values) as spy:
        (result,) = rules.run_rules(
            [rules.unique("t", "key")], lambda _: df, expect_unique=True
        )
    assert result.failures == failures
    assert [call.args[2] for call in spy.call_args_list] == passes


def test_large_file_upsert_is_atomic_in_catalog_view(session, tmp_path, written):
    table = Warehouse(session, str(tmp_path)).table("rows")
    table.replace(
        session.range(0, 400, 1, 4).selectExpr("id", "0 AS n"), clustered_by=["id"]
    )
    table.expose(CatalogView("thinned.numbers", "Some numbers.", {}))
    updates_df = session.range(0, 400, 10).selectExpr("id", "1 AS n")
    with outage_at("rows"):
        merging.upsert(table, updates_df, "id")
    assert collect_sorted_rows(
        session.table("thinned.numbers"), "count(*)", "sum(n)"
    ) == [(400, 0)]
    merging.upsert(table, updates_df, "id")
    assert collect_sorted_rows(
        session.table("thinned.numbers"), "count(*)", "sum(n)"
    ) == [(400, 40)]
    assert find_shuffles(written["rows"][-1]) == []


def test_foreign_key_checks_on_same_parent_share_one_shuffle_of_binary_keys(session):
    valid_key = "0a" * 16
    orphan_key = "ff" * 16
    malformed_keys = ["0A" * 16, "z" * 32, "\n" * 16, ""]
    child_rows = [
        (valid_key, orphan_key),
        (orphan_key, orphan_key),
        (None, valid_key),
        *((value, None) for value in malformed_keys),
    ]
    tables = {
        "child": create_small_dataframe(
            session, child_rows, "scorer string, helper string"
        ),
        "parent": session.range(1).selectExpr(
            f"if(id = 0, '{valid_key}', NULL) AS key"
        ),
    }
    foreign_key_rules = [
        rules.relationships("child", column, ("parent", "key"))
        for column in ("scorer", "helper")
    ]
    violations_df = rules.failing_values(foreign_key_rules, tables.get)
    expected = [
        (0, orphan_key, 1),
        (1, orphan_key, 2),
        *((0, value, 1) for value in malformed_keys),
    ]
    plan = get_physical_plan(violations_df)
    assert_same_rows(collect_sorted_rows(violations_df), expected)
    assert re.findall(r"stack\((\d)", plan) == ["2", "1"]
    assert ["bytes" in shuffle for shuffle in find_shuffles(plan)] == [True]


def test_change_detection_does_not_shuffle_full_target_rows(session):
    target_df = session.range(50).selectExpr("id", "1 AS loaded", "string(id) AS note")
    changes = [
        (1, 1, None),
        (1, 1, None),
        (2, 0, "older"),
        (3, 2, "newer"),
        (None, 1, "keyless"),
    ]
    source_df = target_df.union(
        create_small_dataframe(session, changes, "id bigint, loaded int, note string")
    )
    with patch.object(merging, "materialize", wraps=merging.materialize) as spy:
        changed_df = merging.filter_new_or_changed(source_df, target_df, "id", "loaded")
    assert_same_rows(
        collect_sorted_rows(changed_df),
        [(1, 1, None), (3, 2, "newer"), (None, 1, "keyless")],
    )
    shuffles = find_shuffles(get_physical_plan(spy.call_args_list[0].args[0]))
    assert shuffles and not any("note" in shuffle for shuffle in shuffles)


def test_event_fact_is_sorted_by_match_within_season(session, tmp_path):
    source = write_source(
        tmp_path,
        silver_matches=[make_match(n, match_date=day(9 - n)) for n in range(4)],
        silver_events=[event(n, n % 4) for n in range(8)],
    )
    silver = open_star_schema(
        session, source, None, "silver_matches", "silver_events"
    ).silver
    fact_df = facts.event_fact(
        silver["silver_events"], facts.match_fact(silver["silver_matches"])
    )
    assert [row.event_src_id for row in fact_df.collect()] == [0, 4, 1, 5, 2, 6, 3, 7]


def test_incremental_load_does_not_shuffle_existing_events(session, source, written):
    assert_matches_reference(session, source, "fact_events_incremental")
    assert find_shuffles(written["fact_events"][-1]) == []


def test_incoming_events_are_hashed_after_final_shuffle(session, source):
    with patch.object(merging, "upsert", wraps=merging.upsert) as spy:
        assert_matches_reference(session, source, "fact_events_incremental")
    plan = get_physical_plan(spy.call_args.args[1])
    assert plan.rindex("md5(") < plan.index("Exchange")


def test_wide_export_adds_match_and_team_names_in_final_join(session, source, written):
    assert_matches_reference(session, source, "events_wide_export")
    last_join = re.search("SortMergeJoin.*", written["events_wide"][0])[0]
    assert "match_id" in last_join and "team_id" in last_join


def test_full_load_is_range_partitioned_by_key_in_one_shuffle(
    session, tmp_path, written
):
    table = Warehouse(session, str(tmp_path)).table("rows")
    df = session.range(400).selectExpr("nullif(id DIV 2, 0) AS key", "id % 2 AS loaded")
    merging.load_incrementally(table, df, "key", "loaded")
    assert collect_sorted_rows(table.read()) == [(key, 1) for key in range(1, 200)]
    (shuffle,) = find_shuffles(written["rows"][0])
    assert re.match(r"rangepartitioning\(key.*, 20\)", shuffle)


def test_stream_join_partition_count_scales_with_batch_size(session, source, written):
    assert_matches_reference(session, source, "stream_event_match_join")
    assert re.match(
        r"rangepartitioning.*, 20\)", find_shuffles(written["event_match_pairs"][0])[0]
    )


def get_explicit_shuffles(session, source: str, job_name: str) -> set[tuple[str, int]]:
    """Return the first partition key and partition count of each shuffle a job sizes explicitly."""
    plan = get_physical_plan(JOBS[job_name](session, source))
    shuffles = re.findall(r"partitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plan)
    assert_matches_reference(session, source, job_name)
    return {(key, int(num_partitions)) for key, num_partitions in shuffles}


def test_season_stats_are_aggregated_in_bounded_partitions(session, source):
    shuffles = get_explicit_shuffles(session, source, "player_season_stats")
    assert shuffles == {("event_sk", 20), ("match_season_year", 40)}


def test_duplicate_keys_are_counted_in_bounded_partitions(session, source):
    assert get_explicit_shuffles(session, source, "dq_duplicate_keys") == {
        ("table_no", 25)
    }


def test_event_fact_is_clustered_in_bounded_partitions(session, source, written):
    assert_matches_reference(session, source, "fact_events")
    assert re.match(
        r"rangepartitioning.*, 20\)", find_shuffles(written["fact_events"][0])[0]
    )


def test_suspensions_are_computed_and_checked_in_bounded_partitions(session, tmp_path):
    yellow_card = {"event_type": "Card", "event_detail": "Yellow Card"}
    source = write_source(
        tmp_path,
        silver_matches=[make_match(n) for n in range(40)],
        silver_events=[
            event(n, n // 10, player_id=str(n % 15), **yellow_card) for n in range(400)
        ],
    )
    plan = get_physical_plan(
        assert_matches_reference(session, source, "player_suspensions")
    )
    player_events_shuffle = find_shuffles(plan[: plan.rindex("stack")])[-1]
    assert re.match(
        r"hashpartitioning\(match_src_id\S+ player_id\S+ 40\)", player_events_shuffle
    )


def test_profile_repartitions_only_high_cardinality_columns(session, source):
    ((key, num_partitions),) = get_explicit_shuffles(
        session, source, "silver_events_profile"
    )
    assert (key, num_partitions) == ("place", pytest.approx((400 + 40) / 20, rel=0.15))


def test_club_spells_are_computed_in_bounded_partitions(session, source):
    shuffles = get_explicit_shuffles(session, source, "player_club_spells")
    assert shuffles == {("match_id", 40), ("player_id", 40)}
