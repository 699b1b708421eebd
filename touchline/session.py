"""Spark session defaults, library settings and concurrent execution of actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.touchline.maxGroupRows"
ROWS_PER_TASK = "spark.touchline.rowsPerTask"
SMALL_FILE_BYTES = "spark.touchline.smallFileBytes"
SMALL_INPUT_BYTES = "spark.touchline.smallInputBytes"
STREAM_BATCH_BYTES = "spark.touchline.streamBatchBytes"

_DEFAULTS = {
    MAX_GROUP_ROWS: 500_000,
    ROWS_PER_TASK: 500_000,
    SMALL_FILE_BYTES: 8 << 20,
    SMALL_INPUT_BYTES: 16 << 20,
    STREAM_BATCH_BYTES: 1 << 40,
}
_MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def session_builder(app_name: str = "touchline") -> SparkSession.Builder:
    """Return a builder with the config the jobs are tuned for; the caller sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Runs repeat many small plans, and by default Spark caches only 100 compiled classes.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config, which a step can change without affecting others."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
