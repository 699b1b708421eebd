"""Deduplication by key and uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.errors import KeyConstraintError
from touchline.functions.expressions import all_not_null, quoted


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order_by`` columns. Nulls rank lowest.

    Partial aggregation reduces each task to one row per key before the shuffle, so a key with
    millions of versions does not cause skew.
    """
    value_columns = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    order_struct = f"struct({', '.join(map(quoted, order_by))})"
    row_struct = f"struct({', '.join(map(quoted, [*order_by, *value_columns]))})"
    latest = rows.groupBy(*keys).agg(
        expr(f"max_by({row_struct}, {order_struct}) AS _winner")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in rows.columns
        )
    )


def require_unique(
    rows: DataFrame, key: str, subject: str, allow_null: bool = False
) -> None:
    """Raise ``KeyConstraintError`` with an example if ``key`` has duplicates or disallowed nulls."""
    counts = (
        (rows.where(all_not_null(key)) if allow_null else rows).groupBy(key).count()
    )
    violation = counts.where(f"`count` > 1 OR {quoted(key)} IS NULL").first()
    if violation:
        raise KeyConstraintError(
            f"{subject}: {key} = {violation[key]!r} occurs in {violation['count']} row(s)"
        )
