from __future__ import annotations

import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import create_isolated_session, write_source
from touchline.session import MAX_GROUP_ROWS, SMALL_INPUT_BYTES, session_builder
from touchline.sources.warehouse import Warehouse


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("touchline-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """A session that forces large-input code paths: broadcasts are off and groups are split."""
    return create_isolated_session(
        spark,
        {
            MAX_GROUP_ROWS: 12,
            SMALL_INPUT_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample():
    """Path to the medium-sized sample tables."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Path to sample tables with enough matches and players to evaluate a model."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to small edge-case tables with ties, nulls, duplicates and skewed keys."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a source directory in which every input table is empty."""
    return write_source(tmp_path_factory.mktemp("empty"))
