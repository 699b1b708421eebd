"""Lookup joins for skewed keys and for small DataFrames against large tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.expressions import all_not_null, quoted
from touchline.operators.frames import temp_column_name


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per key.

    ``on`` names the shared join keys, or maps columns of ``df`` to columns of ``lookup_df``. The
    lookup key columns are dropped. ``how`` is 'left', 'inner', 'semi' or 'anti'.

    No broadcast hint is used: AQE broadcasts ``lookup_df`` if it is small, and otherwise splits
    skewed partitions of ``df``. Skew handling requires that the join has its own shuffle on both
    sides and that no downstream operator relies on its partitioning. Plain equality disables it
    next to an aggregation on the same key; null-safe equality is planned on derived keys and
    preserves it. Consecutive lookups on the same key share a shuffle and also disable it, so join
    their lookup tables first.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_mapping = (
        dict(join_keys)
        if isinstance(join_keys, Mapping)
        else {name: name for name in join_keys}
    )
    key_aliases = {
        left: temp_column_name(df, f"lookup_{i}") for i, left in enumerate(key_mapping)
    }
    lookup_df = lookup_df.withColumnsRenamed(
        {key_mapping[left]: alias for left, alias in key_aliases.items()}
    )
    if not match_nulls:
        lookup_df = lookup_df.where(all_not_null(*key_aliases.values()))
        if how in ("inner", "semi"):
            df = df.where(all_not_null(*key_mapping))
    condition = " AND ".join(
        f"{quoted(left)} <=> {alias}" for left, alias in key_aliases.items()
    )
    joined = df.join(lookup_df, expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*key_aliases.values())


def lookup_join_small_left(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a small ``df`` with unique keys to a much larger ``lookup_df``.

    Spark cannot broadcast the left side of a left join and would shuffle the entire lookup table.
    To avoid this, the table is first filtered with a semi join, which can broadcast the keys.
    """
    return lookup_join(df, lookup_join(lookup_df, df.select(key), key, "semi"), key)
