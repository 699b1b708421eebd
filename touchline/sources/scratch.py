"""Scratch files, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import TouchlineError
from touchline.sources.files import Location, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "written", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/touchline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint()``, but downstream steps can prune columns and Spark
    has accurate size statistics when it picks a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    write_parquet(rows, path)
    if (locations := _scratch_locations.get()) is not None:
        locations.append(Location(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def tidying_up() -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context.

    Use for work that writes its results to tables: DataFrames built within the context must not
    be used after it exits.
    """
    locations: list[Location] = []
    token = _scratch_locations.set(locations)
    try:
        yield
    finally:
        _scratch_locations.reset(token)
        for location in locations:
            location.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory; in local mode, default to a temporary one deleted at exit."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise TouchlineError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="touchline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()
