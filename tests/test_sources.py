"""Tests for warehouse tables, leases, scratch files and input tables."""

from __future__ import annotations

import os
import time
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.support.tables import make_df, make_match, collect_sorted_rows
from touchline.errors import (
    AlreadyRunningError,
    MissingColumnsError,
    RowLossError,
    SchemaMismatchError,
    TouchlineError,
)
from touchline.session import run_concurrently
from touchline.sources.files import Location
from touchline.sources.inputs import conform_to_schema, read_table
from touchline.sources.leases import lease
from touchline.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    tidying_up,
)
from touchline.sources.warehouse import MicroBatch


def test_reading_unwritten_table_raises(warehouse):
    with pytest.raises(TouchlineError, match="not been written"):
        warehouse.read("numbers")


def test_table_supports_snapshot_reads_and_rollback(spark, warehouse):
    table = warehouse.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(5,), (6,)],
    )
    table.copy_from(table, version=1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_failed_write_or_validation_does_not_commit(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    with pytest.raises(RowLossError):
        table.replace(spark.range(9), check=Mock(side_effect=RowLossError))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_allows_new_or_missing_columns_but_rejects_type_changes(
    spark, warehouse
):
    table = warehouse.table("numbers")
    table.append(spark.sql("SELECT 1 AS id, 'a' AS old"))
    table.append(spark.sql("SELECT 'b' AS new, 2 AS id"))
    with pytest.raises(SchemaMismatchError, match="column id"):
        table.append(spark.sql("SELECT '3' AS id"))
    assert collect_sorted_rows(table.read()) == [(1, "a", None), (2, None, "b")]


def test_micro_batch_append_is_idempotent_even_after_compaction(spark, warehouse):
    table = warehouse.table("numbers")
    for batch in (
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("b", 0),
        MicroBatch("a", 1),
    ):
        table.append(spark.range(4), batch)
    table.compact()
    table.append(spark.range(4), MicroBatch("a", 1))
    assert (table.read().count(), len(table.read().inputFiles())) == (12, 1)


def test_concurrent_writer_is_rejected_until_lock_is_released(spark, warehouse):
    with warehouse.table("numbers").exclusive():
        with pytest.raises(AlreadyRunningError):
            warehouse.table("numbers").replace(spark.range(1))
    assert warehouse.table("numbers").replace(spark.range(1)).count() == 1


def test_expired_lease_is_ignored_but_not_deleted(warehouse):
    expired_lease = warehouse.root / "lease/abandoned"
    expired_lease.write_text()
    os.utime(expired_lease.path, (0, 0))
    with lease(warehouse.root / "lease"):
        assert expired_lease.exists()


def test_held_lease_is_renewed(warehouse):
    with lease(warehouse.root / "lease", seconds=1.5):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), lease(
            warehouse.root / "lease", seconds=1.5
        ):
            pass


def test_warehouse_tables_can_be_queried_as_views(spark, warehouse):
    warehouse.table("clubs").replace(spark.range(3))
    warehouse.table("rejected/clubs").replace(spark.range(1))
    assert warehouse.table_names() == ["clubs", "rejected/clubs"]
    warehouse.create_views()
    assert collect_sorted_rows(spark.sql("FROM clubs EXCEPT FROM rejected_clubs")) == [
        (1,),
        (2,),
    ]


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cleanup_removes_only_scratch_files_created_in_context(spark, warehouse):
    outer_df = materialize(spark.range(1))
    with tidying_up():
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(2))])
        stored_df = warehouse.table("numbers").replace(inner_df)
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())
    assert (outer_df.count(), stored_df.count()) == (1, 2)


def test_unused_folders_excludes_folders_referenced_by_another_table(spark, warehouse):
    staging_table = warehouse.table("trial/numbers")
    superseded_df = staging_table.replace(spark.range(1))
    staging_table.replace(spark.range(2))
    warehouse.table("numbers").copy_from(staging_table)
    staging_table.replace(spark.range(3))
    (unused_folder,) = warehouse.unused_folders()
    assert all(unused_folder in file for file in superseded_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(TouchlineError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(cluster_session, "rows")


def test_inputs_are_validated_against_declared_schema(spark):
    matches_df = make_df(spark, "silver_matches", [make_match(1)])
    drifted_df = matches_df.selectExpr(
        "* EXCEPT (match_id)", "int(match_id) AS match_id", "1 AS crowd"
    )
    conformed_df = conform_to_schema(drifted_df, "silver_matches")
    assert {("match_id", "bigint"), ("crowd", "int")} < set(conformed_df.dtypes)
    with pytest.raises(MissingColumnsError, match="silver_matches lacks venue_id"):
        conform_to_schema(matches_df.drop("venue_id"), "silver_matches")


def test_read_table_supports_warehouse_and_catalog_sources(spark, warehouse):
    warehouse.table("silver_matches").replace(
        make_df(spark, "silver_matches", [make_match(1)])
    )
    make_df(spark, "silver_matches", [make_match(2)]).createOrReplaceGlobalTempView(
        "silver_matches"
    )
    for source, match_id in ((warehouse.path, 1), ("catalog:global_temp", 2)):
        assert collect_sorted_rows(
            read_table(spark, source, "silver_matches"), "match_id"
        ) == [(match_id,)]
