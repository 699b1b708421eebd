"""Tests that streaming output is independent of arrival order, batch size and restarts."""

from __future__ import annotations

import os
from itertools import count

import pytest
from tests.support.tables import (
    assert_same_rows,
    day,
    query_duckdb,
    event,
    make_match,
    collect_sorted_rows,
    create_isolated_session,
    write_source,
)
from touchline.session import STREAM_BATCH_BYTES
from touchline.specs import render_spec_sql
from touchline.streaming import live_tables, monitor, pairing


@pytest.mark.parametrize(
    "job",
    [
        live_tables.stream_league_table,
        live_tables.stream_live_scores,
        monitor.stream_load_monitor,
        pairing.stream_event_match_join,
    ],
)
def test_output_matches_spec_with_single_file_batches_and_on_rerun(
    spark, warehouse, awkward, job
):
    small_batch_session = create_isolated_session(spark, {STREAM_BATCH_BYTES: 1})
    expected = query_duckdb(awkward, render_spec_sql(job.__name__)).fetchall()
    for _ in range(2):
        assert_same_rows(
            collect_sorted_rows(job(small_batch_session, awkward, warehouse.path)),
            expected,
        )


def test_rerun_on_single_file_table_does_not_double_count(spark, warehouse, tmp_path):
    source = write_source(tmp_path, silver_events=[event(1), event(1), event(2)])
    for _ in range(2):
        windows_df = monitor.stream_load_monitor(spark, source, warehouse.path)
        assert (
            collect_sorted_rows(windows_df, "rows_received", "distinct_events")
            == [(3, 2)] * 7
        )


def test_file_with_old_modification_time_is_still_processed(spark, warehouse, tmp_path):
    source = write_source(tmp_path, files=2, silver_events=[event(1), event(2)])
    os.utime(f"{source}/silver_events.parquet/part-1.parquet", (0, 0))
    windows_df = monitor.stream_load_monitor(spark, source, warehouse.path)
    assert collect_sorted_rows(windows_df, "rows_received") == [(2,)] * 7
