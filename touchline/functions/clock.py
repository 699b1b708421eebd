"""Timestamp expressions. Times are stored as UTC ``timestamp_ntz`` in any session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def time_literal(timestamp: datetime | None) -> str:
    """Format a naive datetime as a SQL literal; ``lit`` would interpret it as local time."""
    if timestamp is None:
        return "CAST(NULL AS timestamp_ntz)"
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def current_utc_literal() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same value."""
    return expr(time_literal(datetime.now(UTC).replace(tzinfo=None)))


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact number of seconds between two ``timestamp_ntz`` values."""
    return f"CAST({end} - {start} AS decimal(20, 6))"
