"""Table merges: upserts, high-water-mark incremental loads and derived table refreshes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from touchline.errors import SchemaMismatchError
from touchline.functions.clock import time_literal
from touchline.functions.expressions import all_not_null, named_exprs, quoted
from touchline.functions.keys import row_hash
from touchline.operators.dedup import latest_per_key, require_unique
from touchline.operators.frames import (
    create_small_dataframe,
    temp_column_name,
    union_all,
)
from touchline.operators.joins import lookup_join, lookup_join_small_left
from touchline.operators.layout import repartition_by_size
from touchline.session import ROWS_PER_TASK, run_concurrently, get_setting
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import FileChanges, Table, Transform

INITIAL_WATERMARK = datetime(1900, 1, 1)
ROWS_PER_FILE = 4_000_000


def require_same_types(expected: Mapping[str, str], offered: Mapping[str, str]) -> None:
    """Raise ``SchemaMismatchError`` unless column names and types match, ignoring order."""
    for column in {**expected, **offered}:
        if expected.get(column) != offered.get(column):
            raise SchemaMismatchError(column, expected.get(column), offered.get(column))


def require_same_schema(target_df: DataFrame, offered: DataFrame) -> None:
    """Apply ``require_same_types`` to the schemas of two DataFrames."""
    require_same_types(dict(target_df.dtypes), dict(offered.dtypes))


def read_groups(table: Table, groups: DataFrame) -> DataFrame:
    """Read the rows that match ``groups``. For large files, only the keys are shuffled."""
    locations = _GroupLocations.search(
        table, groups, _get_count_and_range_filter(groups)[1]
    )
    matched_dfs = (
        materialize(locations.join("semi", batch, table.read_files(batch)))
        for batch in locations.batches
    )
    other_files_df = table.read_files(locations.other_files)
    return union_all(
        [
            lookup_join(
                other_files_df, groups, groups.columns, "semi", match_nulls=True
            ),
            *matched_dfs,
        ]
    )


def replace_groups(
    table: Table, groups: DataFrame, rows: DataFrame, within: str = "true"
) -> FileChanges:
    """Delete the rows that match ``groups`` and insert ``rows`` in a single operation.

    Only files with matching rows are rewritten. The search skips files outside the groups' id
    range and files with no row satisfying ``within``. Matching is null-safe. Rows retained in
    large files are not shuffled; small files are reclustered together with ``rows``.
    """
    with table.exclusive():
        require_same_schema(table.read(), rows)
        return _prepare_replacement(table, groups, rows, within)()


def upsert(table: Table, rows: DataFrame, key: str) -> FileChanges:
    """Replace existing rows that share a key with ``rows`` and insert the rest.

    Nothing is deleted. A null or duplicate key raises ``KeyConstraintError`` before the table changes.
    """
    check_key = partial(
        require_unique, key=key, subject=f"rows offered to {table.name}"
    )
    with table.exclusive():
        if not table.exists():
            return FileChanges(0, 0, len(table.replace(rows, check_key).inputFiles()))
        require_same_schema(table.read(), rows)
        updates_df = materialize(rows)
        prepare_rewrite = partial(
            _prepare_replacement, table, updates_df.select(key), updates_df, "true"
        )
        _, rewrite = run_concurrently(
            table.spark, [partial(check_key, updates_df), prepare_rewrite]
        )
        return rewrite()


def latest_versions(
    rows: DataFrame, key: str, time: str = "ingestion_date"
) -> DataFrame:
    """Return the latest row for each non-null key in a batch."""
    return latest_per_key(rows.where(all_not_null(key)), [key], [time])


def drop_stale_rows(
    rows: DataFrame, target_df: DataFrame, key: str, time: str
) -> DataFrame:
    """Drop rows older than the target row with the same key; a null timestamp counts as oldest."""
    _, range_filter = _get_count_and_range_filter(rows.select(key))
    target_times_df = target_df.where(range_filter).select(
        key, *named_exprs(_stored_time=time)
    )
    recent_df = lookup_join_small_left(rows, target_times_df, key).where(
        f"_stored_time IS NULL OR {time} >= _stored_time"
    )
    return recent_df.drop("_stored_time")


def filter_new_or_changed(
    rows: DataFrame, target_df: DataFrame, key: str, time: str
) -> DataFrame:
    """Return new rows, and changed rows that are not older than the target row with the same key.

    Rows are compared by hash to avoid shuffling both full tables for a few changes.
    """
    hash_expr = row_hash(*rows.columns)
    join_keys = [key, temp_column_name(rows, "digest")]
    hashed_source_df, hashed_target_df = (
        df.withColumn(join_keys[-1], hash_expr) for df in (rows, target_df)
    )
    new_hashes_df = materialize(
        hashed_source_df.select(*join_keys).subtract(
            hashed_target_df.select(*join_keys)
        )
    )
    matched_df = lookup_join(
        hashed_source_df, new_hashes_df, join_keys, "semi", match_nulls=True
    )
    changed_df = materialize(matched_df.drop(join_keys[-1]).distinct())
    return drop_stale_rows(changed_df, target_df, key, time)


def high_water_mark(target_df: DataFrame, time: str) -> datetime:
    """Return the table's latest load time, or ``INITIAL_WATERMARK`` if it has none."""
    return target_df.agg(F.max(time)).first()[0] or INITIAL_WATERMARK


def filter_after_watermark(
    rows: DataFrame, time: str, watermark: datetime
) -> DataFrame:
    """Return rows strictly after the watermark, pushed down as a literal to skip older files."""
    return rows.where(f"{time} > {time_literal(watermark)}")


def load_incrementally(
    table: Table,
    rows: DataFrame,
    key: str,
    time: str,
    full_refresh: bool = False,
    transform: Transform = lambda df: df,
) -> None:
    """Upsert rows newer than the table's high-water mark, rejecting schema changes.

    Rows at or before the watermark, or with a null timestamp, are skipped. An initial load or a
    ``full_refresh`` rebuilds the table from ``rows`` regardless of timestamps and schema.
    ``transform`` builds the output rows afterwards, so deduplication does not shuffle derived columns.
    """
    with table.exclusive():
        if full_refresh or not table.exists():
            partitioned_df = repartition_by_size(
                rows.where(all_not_null(key)), [key], rows.count(), ranges=True
            )
            table.replace(transform(latest_versions(partitioned_df, key, time)))
            return
        target_df = table.read()
        require_same_schema(target_df, transform(rows))
        incremental_df = filter_after_watermark(
            rows, time, high_water_mark(target_df, time)
        )
        upsert(table, transform(latest_versions(incremental_df, key, time)), key)


def upsert_and_refresh(
    base_table: Table,
    updates_df: DataFrame,
    key: str,
    derived_table: Table,
    group: Sequence[str],
    derive: Transform,
) -> DataFrame:
    """Upsert into ``base_table`` and recompute the affected groups of ``derived_table``.

    Returns the affected groups: those containing the old or new version of an updated row. The
    derived table is written first because, once the base table has changed, a restart can no
    longer determine which groups the old versions belonged to.
    """
    with base_table.exclusive():
        base_df = base_table.read()
        updated_keys_df = updates_df.select(key)
        replaced_df = lookup_join(base_df, updated_keys_df, key, "semi")
        affected_groups_df = materialize(
            replaced_df.select(*group).union(updates_df.select(*group)).distinct()
        )
        affected_rows_df = lookup_join(
            base_df, affected_groups_df, group, "semi", match_nulls=True
        )
        merged_df = lookup_join(
            affected_rows_df, updated_keys_df, key, "anti"
        ).unionByName(updates_df)
        replace_groups(derived_table, affected_groups_df, derive(merged_df))
        replace_groups(base_table, updated_keys_df, updates_df)
    return affected_groups_df


def compare_versions(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count each table's rows before and after, and the rows added, removed and changed.

    Rows are matched null-safely on the table's ``keys`` and compared by hash.
    """

    def hash_rows(name: str, rows: DataFrame, version: str) -> DataFrame:
        key_exprs = {
            f"key_{index}": f"string({quoted(column)})"
            for index, column in enumerate(keys[name])
        }
        return rows.select(
            *named_exprs(table_no=str(list(keys).index(name)), **key_exprs),
            row_hash(*before[name].columns).alias(version),
        )

    hashes_df = union_all(
        hash_rows(name, tables[name], version)
        for name in keys
        for version, tables in (("old", before), ("new", after))
    )
    key_columns = hashes_df.drop("old", "new").columns
    hash_pairs_df = hashes_df.groupBy(*key_columns).agg(
        *named_exprs(old="max(old)", new="max(new)")
    )
    counts_df = hash_pairs_df.groupBy("table_no").agg(
        *named_exprs(
            rows_before="count(old)",
            rows_after="count(new)",
            rows_added="count_if(old IS NULL)",
            rows_removed="count_if(new IS NULL)",
            rows_changed="count_if(old <> new)",
        )
    )
    indexed_names = list(enumerate(keys))
    table_names_df = create_small_dataframe(
        counts_df.sparkSession, indexed_names, "table_no int, table_name string"
    )
    return table_names_df.join(counts_df, "table_no", "left").drop("table_no").fillna(0)


@dataclass(frozen=True)
class _GroupLocations:
    """The files of a table that contain rows of the requested groups.

    Large files are grouped into ``batches``, each with few enough matches to broadcast their keys.
    ``other_files`` are small or have too many matches. ``keys`` has one row per matched row.
    """

    keys: DataFrame
    row_count: int
    batches: list[list[str]]
    other_files: list[str]

    @classmethod
    def search(cls, table: Table, groups: DataFrame, within: str) -> _GroupLocations:
        # A checksum is cheaper to shuffle than a file name; a collision only rewrites an extra file.
        file_keys_df = (
            table.read()
            .where(within)
            .selectExpr(
                *map(quoted, groups.columns), "crc32(_metadata.file_name) AS _file"
            )
        )
        keys_df = lookup_join(
            file_keys_df, groups, groups.columns, "semi", match_nulls=True
        )
        if large_files := table.large_file_names():
            keys_df = materialize(keys_df)
        # Safe to collect: one count per file is no larger than Spark's own file listing.
        match_counts = dict(keys_df.groupBy("_file").count().collect())
        max_batch_rows = get_setting(table.spark, ROWS_PER_TASK)
        batches = []
        other_files = []
        remaining_capacity = 0
        for name in table.file_names():
            if not (count := match_counts.get(crc32(name.encode()))):
                continue
            if name not in large_files or count > max_batch_rows:
                other_files.append(name)
                continue
            if count > remaining_capacity:
                batches.append([])
                remaining_capacity = max_batch_rows
            batches[-1].append(name)
            remaining_capacity -= count
        return cls(keys_df, sum(match_counts.values()), batches, other_files)

    def join(self, how: str, batch: Sequence[str], rows: DataFrame) -> DataFrame:
        """Return the matched ('semi') or unmatched ('anti') rows of a batch of files."""
        in_batch = col("_file").isin([crc32(name.encode()) for name in batch])
        keys_df = self.keys.where(in_batch).drop("_file")
        return lookup_join(
            rows, broadcast(keys_df), keys_df.columns, how, match_nulls=True
        )


def _prepare_replacement(
    table: Table, groups: DataFrame, rows: DataFrame, within: str
) -> Callable[[], FileChanges]:
    """Find the files that contain the groups and return a callable that rewrites them."""
    join_keys = groups.columns

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        return lookup_join(
            existing_df, groups, join_keys, "anti", match_nulls=True
        ).unionByName(rows)

    group_count, range_filter = _get_count_and_range_filter(groups)
    if not group_count and rows.isEmpty():
        return table.unchanged
    locations = _GroupLocations.search(table, groups, f"({within}) AND {range_filter}")
    batch_deletes = [
        (batch, partial(locations.join, "anti", batch)) for batch in locations.batches
    ]
    estimated_extra_rows = (
        group_count if batch_deletes else max(group_count - locations.row_count, 0)
    )
    extra_files = estimated_extra_rows // get_setting(table.spark, ROWS_PER_TASK)
    return partial(
        table.rewrite, locations.other_files, apply_changes, extra_files, batch_deletes
    )


def _get_count_and_range_filter(groups: DataFrame) -> tuple[int, str]:
    """Return the group count and a SQL range predicate on integer columns that all groups satisfy."""
    integer_columns = [
        quoted(name)
        for name, data_type in groups.dtypes
        if data_type in ("int", "bigint")
    ]
    predicate_exprs = (
        f"""format_string('({name} BETWEEN %s AND %s OR {name} IS NULL AND %s)',
            min({name}), max({name}), count({name}) < count(*))"""
        for name in integer_columns
    )
    group_count, *predicates = groups.selectExpr("count(*)", *predicate_exprs).first()
    return group_count, " AND ".join(["true", *predicates])
