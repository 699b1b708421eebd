"""Tests that a feed's files are parsed on all cores, regardless of landing table partitioning."""

from __future__ import annotations

from unittest.mock import patch

from tests.support.tables import collect_sorted_rows, create_isolated_session
from touchline.layers import bronze
from touchline.session import SMALL_INPUT_BYTES
from touchline.sources.warehouse import Warehouse


def test_many_small_files_are_parsed_in_bounded_partitions(spark, tmp_path):
    session = create_isolated_session(spark, {SMALL_INPUT_BYTES: 100})
    num_cores = session.sparkContext.defaultParallelism
    match_ids = range(100_000, 100_000 + 100 * num_cores)
    # Synthetic 15-byte files, all in a single partition.
    files_df = session.range(match_ids.start, match_ids.stop, 1, 1).selectExpr(
        "id || '.csv' AS file_path",
        "'matches' AS feed",
        "timestamp_ntz'2024-09-01 00:00:00' AS delivered_at",
        r"binary('match_id\n' || id) AS content",
    )
    warehouse = Warehouse(session, str(tmp_path))
    with patch.object(bronze, "_BYTES_PER_TASK", 50 * 15):
        bronze.load_files(warehouse, files_df, ["matches"])
    bronze_table = bronze.get_bronze_table(warehouse, "matches")
    assert collect_sorted_rows(bronze_table.read(), "source_file", "match_id") == [
        (f"{n}.csv", str(n)) for n in match_ids
    ]
    assert len(bronze_table.file_names()) == 2 * num_cores
