"""Helpers for building dimension tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.functions.keys import surrogate_key
from touchline.operators.dedup import latest_per_key
from touchline.operators.joins import lookup_join
from touchline.operators.ordered import OrderedGroups, RecentRows, RunningSum


def build_scd1_dimension(
    source: DataFrame,
    business_key: Sequence[str],
    surrogate_key_column: str,
    renames: Mapping[str, str] | None = None,
    keep_repeats: bool = False,
) -> DataFrame:
    """Build an SCD Type 1 dimension with a surrogate key followed by all source columns.

    Any existing ``surrogate_key_column`` is replaced. Exact duplicates are removed unless
    ``keep_repeats`` is set, which lets a uniqueness test detect them.
    """
    members = source.drop(surrogate_key_column)
    if not keep_repeats:
        members = members.distinct()
    dimension = members.select(
        surrogate_key(*business_key).alias(surrogate_key_column), "*"
    )
    return dimension.withColumnsRenamed(dict(renames or {}))


def with_inferred_members(
    dimension: DataFrame, facts: DataFrame, key: str, defaults: Mapping[str, Column]
) -> DataFrame:
    """Add an inferred member for each key in ``facts`` that is missing from the dimension.

    Inferred members use the per-key maximum of each ``facts`` column, the ``defaults``, and null
    for the remaining columns. Facts are aggregated to one row per key before the join.
    """
    fact_keys = facts.groupBy(key).agg(
        *(F.max(column).alias(column) for column in facts.columns if column != key)
    )
    inferred_members = lookup_join(fact_keys, dimension.select(key), key, "anti")
    return dimension.unionByName(
        inferred_members.withColumns(dict(defaults)), allowMissingColumns=True
    )


def deduplicate_snapshots(
    df: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep one snapshot per key and time, breaking ties by the highest tracked column values."""
    valid_snapshots = df.where(all_not_null(key, time_column)).select(
        key, time_column, *tracked_columns
    )
    return latest_per_key(valid_snapshots, [key, time_column], tracked_columns)


def build_scd2_dimension(
    df: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with one validity interval per change in the tracked columns."""
    versions = (
        OrderedGroups.of(
            deduplicate_snapshots(df, key, time_column, tracked_columns),
            [key],
            [time_column],
        )
        .scan(_states=RecentRows(tracked_columns))
        .where("get(_states, 1) IS DISTINCT FROM _states[0]")
        .scan(_number=RunningSum("1"))
        .scan(backwards=True, _starts=RecentRows([time_column]))
        .rows()
    )
    return versions.select(
        key,
        *named_exprs(version_no="int(_number)"),
        *tracked_columns,
        *named_exprs(
            valid_from=time_column,
            valid_to=f"get(_starts, 1).{time_column}",
            is_current="size(_starts) = 1",
        ),
    )
