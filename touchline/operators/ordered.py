"""Skew-tolerant window operations: running totals, lag/lead and ranks.

A SQL window sends each group to one task, which fails when one club or placeholder id accounts for
a third of the table. These operators check group sizes first. Ordinary groups use a plain window.
Oversized groups are range-partitioned into blocks; each block is scanned independently and then
combined with a one-row summary of the preceding blocks. Both paths give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from touchline.functions.expressions import named_exprs, quoted
from touchline.operators.joins import lookup_join
from touchline.operators.layout import repartition_by_size
from touchline.session import MAX_GROUP_ROWS, get_setting
from touchline.sources.scratch import materialize

BLOCK_COLUMN = "_block"

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null SQL expression, up to and including the current row."""

    value: str

    def within_block(self, window: str) -> str:
        return f"sum({self.value}) OVER ({window} {_CUMULATIVE_FRAME})"

    def over_earlier_blocks(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_PRECEDING_FRAME})"

    def combine(self, preceding: str, local: str) -> str:
        return f"coalesce({preceding}, 0) + {local}"


@dataclass(frozen=True)
class LastNonNull:
    """Last non-null value of a SQL expression, up to and including the current row."""

    value: str

    def within_block(self, window: str) -> str:
        return f"last({self.value}, true) OVER ({window} {_CUMULATIVE_FRAME})"

    def over_earlier_blocks(self, summary: str, window: str) -> str:
        return f"last({summary}, true) OVER ({window} {_PRECEDING_FRAME})"

    def combine(self, preceding: str, local: str) -> str:
        return f"coalesce({local}, {preceding})"


@dataclass(frozen=True)
class RecentRows:
    """Array of structs of ``columns``: the current row, then up to ``depth`` preceding rows."""

    columns: Sequence[str]
    depth: int = 1

    def within_block(self, window: str) -> str:
        row_struct = f"struct({', '.join(self.columns)})"
        lag_exprs = [
            f"lag({row_struct}, {offset}) OVER ({window})"
            for offset in range(1, self.depth + 1)
        ]
        return f"array_compact(array({row_struct}, {', '.join(lag_exprs)}))"

    def over_earlier_blocks(self, summary: str, window: str) -> str:
        lag_exprs = [
            f"lag({summary}, {offset}) OVER ({window})"
            for offset in range(1, self.depth + 1)
        ]
        return f"flatten(array_compact(array({', '.join(lag_exprs)})))"

    def combine(self, preceding: str, local: str) -> str:
        return f"slice(concat({local}, {preceding}), 1, {self.depth + 1})"


Scan = RunningSum | LastNonNull | RecentRows


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first, without ties)."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int = 0,
    ) -> OrderedGroups:
        """Split groups by size; an approximate ``row_count`` bounds ordinary groups' partition size."""
        ordinary_df, oversized_df, num_blocks = split_by_group_size(df, keys)
        if oversized_df is not None:
            # Range boundaries are sampled, so materialize to keep the block ids stable.
            partitioned_df = oversized_df.repartitionByRange(num_blocks, *keys, *order)
            oversized_df = materialize(
                partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id())
            )
        return cls(
            keys, order, repartition_by_size(ordinary_df, keys, row_count), oversized_df
        )

    def scan(self, backwards: bool = False, **scans: Scan) -> OrderedGroups:
        """Add one window column per keyword argument; ``backwards`` reverses the sort order."""
        window = _window_spec_sql(self.keys, self.order, backwards)
        columns = named_exprs(
            **{name: scan.within_block(window) for name, scan in scans.items()}
        )
        oversized_df = (
            None if self.oversized is None else self._scan_blocks(scans, backwards)
        )
        return replace(
            self, ordinary=self.ordinary.select("*", *columns), oversized=oversized_df
        )

    def where(self, condition: str) -> OrderedGroups:
        oversized_df = (
            None if self.oversized is None else self.oversized.where(condition)
        )
        return replace(
            self, ordinary=self.ordinary.where(condition), oversized=oversized_df
        )

    def rows(self) -> DataFrame:
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized.drop(BLOCK_COLUMN))

    def _scan_blocks(self, scans: dict[str, Scan], backwards: bool) -> DataFrame:
        block_key = [*self.keys, BLOCK_COLUMN]
        block_window = _window_spec_sql(block_key, self.order, backwards)
        cross_block_window = _window_spec_sql(self.keys, [BLOCK_COLUMN], backwards)
        local_df = self.oversized.select(
            "*",
            *named_exprs(
                **{
                    name: scan.within_block(block_window)
                    for name, scan in scans.items()
                }
            ),
            *named_exprs(
                _ends_block=f"lead(true, 1, false) OVER ({block_window}) = false"
            ),
        )
        preceding_exprs = {
            f"_earlier_{name}": scan.over_earlier_blocks(name, cross_block_window)
            for name, scan in scans.items()
        }
        preceding_df = local_df.where("_ends_block").select(
            *block_key, *named_exprs(**preceding_exprs)
        )
        combined_exprs = {
            name: scan.combine(f"_earlier_{name}", name) for name, scan in scans.items()
        }
        return lookup_join(local_df, preceding_df, block_key, match_nulls=True).select(
            *self.oversized.columns, *named_exprs(**combined_exprs)
        )


def rank_within(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], rank_column: str
) -> DataFrame:
    """Rank rows within each group by ``measures``, descending with nulls last.

    Ties share a rank and leave a gap. Oversized groups are ranked from the row counts of their
    distinct measure values, so the work stays distributed even when every row in a group ties.
    """
    ordinary_df, oversized_df, _ = split_by_group_size(df, keys)
    ranked_df = ordinary_df.withColumn(
        rank_column, expr(f"rank() OVER ({_window_spec_sql(keys, measures, True)})")
    )
    if oversized_df is None:
        return ranked_df
    rank_keys = [*keys, *measures]
    tie_counts_df = oversized_df.groupBy(*rank_keys).agg(*named_exprs(_ties="count(*)"))
    rank_lookup_df = (
        OrderedGroups.of(tie_counts_df, keys, measures)
        .scan(backwards=True, _through=RunningSum("_ties"))
        .rows()
        .select(*rank_keys, *named_exprs(**{rank_column: "int(_through - _ties + 1)"}))
    )
    return ranked_df.unionByName(
        lookup_join(oversized_df, rank_lookup_df, rank_keys, match_nulls=True)
    )


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    row_id: str,
    row_time: str,
    version_time: str,
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's timestamp.

    Versions must have a non-null key and timestamp and be unique on that pair. Both inputs are
    unioned into one timeline per key and forward-filled, which avoids a many-to-many join.
    """
    value_columns_sql = ", ".join(
        quoted(column) for column in versions_df.columns if column != key
    )
    timeline_df = df.select(
        "*", *named_exprs(_time=row_time, _is_row="true")
    ).unionByName(
        versions_df.select(
            key,
            *named_exprs(
                _time=version_time, _is_row="false", _new=f"struct({value_columns_sql})"
            ),
        ),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups.of(timeline_df, [key], ["_time", "_is_row", row_id])
        .scan(_version=LastNonNull("_new"))
        .where("_is_row")
        .rows()
        .selectExpr(*map(quoted, df.columns), "_version.*")
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return ordinary-group rows, oversized-group rows (or None) and the latter's block count."""
    max_group_rows = get_setting(df.sparkSession, MAX_GROUP_ROWS)
    skewed_keys_df = df.groupBy(*keys).count().where(f"`count` > {max_group_rows}")
    if skewed_keys_df.isEmpty():
        return df, None, 0
    df = materialize(df)
    skewed_keys_df = materialize(skewed_keys_df)
    skewed_keys_df, skewed_row_count = (
        skewed_keys_df.select(*keys),
        skewed_keys_df.agg(F.sum("count")).first()[0],
    )
    return (
        lookup_join(df, skewed_keys_df, keys, "anti", match_nulls=True),
        lookup_join(df, skewed_keys_df, keys, "semi", match_nulls=True),
        ceil(2 * skewed_row_count / max_group_rows),
    )


def _window_spec_sql(
    keys: Sequence[str], order: Sequence[str], descending: bool
) -> str:
    direction = "DESC NULLS LAST" if descending else "ASC NULLS FIRST"
    order_by_sql = ", ".join(f"{quoted(column)} {direction}" for column in order)
    return f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by_sql}"
