"""Versioned Parquet tables, committed atomically through a manifest file.

Overwriting a Parquet folder in place deletes the old data before the new data exists. Instead, each
write goes to a new folder, and a versioned manifest listing the table's files is committed last.
Readers never see a partial write, and an interrupted job leaves the table intact.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename, dirname, normpath, relpath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.errors import RowLossError, SchemaMismatchError, TouchlineError
from touchline.operators.layout import clustered
from touchline.session import SMALL_FILE_BYTES, clone_session, get_setting
from touchline.sources.files import Location, write_parquet
from touchline.sources.leases import lease
from touchline.sources.scratch import new_scratch_path
from touchline.sources.views import CatalogView

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], object]
Transform = Callable[[DataFrame], DataFrame]

_DATA_PREFIX = "data-"
_TARGET_FILE_BYTES = 128 << 20
_COMPACTION_FILE_THRESHOLD = 4


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by stream name and batch ID."""

    stream: str
    number: int


class FileChanges(NamedTuple):
    """Counts of the files retained, replaced and added by a merge or compaction."""

    kept: int
    rewritten: int
    written: int


class Warehouse:
    """A folder of named tables. Defaults to a new folder under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Location(spark, path or new_scratch_path(spark, "warehouse"))
        self.path = self.root.path

    def table(self, name: str) -> Table:
        return Table(self, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self, prefix: str = "") -> list[str]:
        """The tables that have been written, such as 'dim_teams' and 'rejected/silver_teams'."""
        names = []
        for entry in (self.root / prefix).folders():
            if self.table(prefix + entry).exists():
                names.append(prefix + entry)
            elif not entry.startswith(("_", _DATA_PREFIX)):
                names += self.table_names(f"{prefix}{entry}/")
        return names

    def unused_folders(self) -> list[str]:
        """List data folders that no current table version references, for retention cleanup.

        In-progress writes also appear unreferenced, so call this only when no writer is active.
        """
        existing, referenced = set(), set()
        for name in self.table_names():
            existing |= {
                f"{name}/{f}"
                for f in (self.root / name).folders()
                if f.startswith(_DATA_PREFIX)
            }
            referenced |= {
                normpath(f"{name}/{folder}")
                for folder in self.table(name).data_folders()
            }
        return [f"{self.path}/{folder}" for folder in sorted(existing - referenced)]

    def create_views(self) -> None:
        """Register each table's current version as a temp view, named with '_' in place of '/'."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name.replace("/", "_"))


@dataclass(frozen=True)
class _Manifest:
    """A version's table-relative paths, schema, and last committed batch ID per stream.

    Also records the range clustering columns and the source's column types.
    """

    paths: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    batches: dict[str, int] = field(default_factory=dict)
    clustered_by: list[str] = field(default_factory=list)
    source_types: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned table. Every write commits a new version and leaves earlier ones readable."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.spark = warehouse.spark
        self._folder = warehouse.root / name
        self._versions = self._folder / "_versions"
        self._views = self._folder / "_views"
        self._root = warehouse.root
        self._is_held = False

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        return int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0

    def exists(self) -> bool:
        return self.version() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the current one."""
        manifest = self._pointer(version)
        if not manifest.paths:
            raise TouchlineError(f"table {self.name} has not been written yet")
        return self._read(manifest.paths, StructType.fromJson(manifest.schema))

    def file_names(self) -> list[str]:
        """Return the sorted names of the current version's data files."""
        return sorted(map(basename, self._file_sizes()))

    def large_file_names(self) -> set[str]:
        """Return the names of files too large to shuffle in a merge, individually or combined."""
        sizes = self._file_sizes()
        threshold = get_setting(self.spark, SMALL_FILE_BYTES)
        exceeds_limit = (
            sum(size for size in sizes.values() if size < threshold)
            > _COMPACTION_FILE_THRESHOLD * threshold
        )
        return {
            basename(file)
            for file, size in sizes.items()
            if exceeds_limit or size >= threshold
        }

    def read_files(self, names: Collection[str]) -> DataFrame:
        """Read only the named data files of the current version."""
        paths = [file for file in self._file_sizes() if basename(file) in names]
        return self._read(paths, StructType.fromJson(self._pointer().schema))

    def data_folders(self) -> set[str]:
        """Return the current version's data folders, relative to the table folder."""
        return {
            dirname(p) if p.endswith(".parquet") else p for p in self._pointer().paths
        }

    def source_types(self) -> dict[str, str]:
        """Return the source column types recorded at the last full load, if any."""
        return self._pointer().source_types

    def expose(self, view: CatalogView) -> None:
        """Register a catalog view over the table. Every subsequent commit refreshes it."""
        with self.exclusive():
            self.read()
            self._point(view, self._pointer())
            (self._views / f"{view.name}.json").write_text(json.dumps(asdict(view)))

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the table's reentrant write lock, for read-modify-write operations."""
        if self._is_held:
            yield
            return
        with lease(self._folder / "_writers"):
            self._is_held = True
            try:
                yield
            finally:
                self._is_held = False

    def replace(
        self,
        df: DataFrame,
        check: Check | None = None,
        clustered_by: Sequence[str] = (),
        source_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return its new contents; ``check`` may raise to abort the commit.

        If ``df`` is already clustered, pass ``clustered_by`` so that merges preserve the layout.
        """
        with self.exclusive():
            folder = self._write(df)
            written_df = self._read([folder], df.schema)
            if check:
                check(written_df)
            cluster_columns = list(clustered_by)
            column_types = dict(source_types or {})
            self._publish(
                _Manifest(
                    [folder], df.schema.jsonValue(), {}, cluster_columns, column_types
                )
            )
        return written_df

    def replace_clustered(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Overwrite the table with ``df``, range-partitioned and sorted by ``columns``."""
        return self.replace(clustered(df, columns), clustered_by=columns)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows with schema evolution; new columns read as null in existing rows.

        Idempotent when ``batch`` is given: an already committed micro-batch is skipped.
        """
        with self.exclusive():
            manifest = self._pointer()
            if batch and manifest.batches.get(batch.stream, -1) >= batch.number:
                return
            schema = _merge_schema(StructType.fromJson(manifest.schema), df)
            batches = manifest.batches | ({batch.stream: batch.number} if batch else {})
            paths = [*manifest.paths, self._write(df)]
            self._publish(_Manifest(paths, schema.jsonValue(), batches))

    def rewrite(
        self,
        file_names: Collection[str],
        transform: Transform,
        extra_files: int = 0,
        file_filters: Iterable[tuple[Collection[str], Transform]] = (),
    ) -> FileChanges:
        """Rewrite the named files with ``transform`` applied, without copying the other files.

        For a clustered table, the output is range-partitioned to match the average file size
        (capped at the target size), with ``extra_files`` additional partitions.
        ``file_filters`` pairs additional files with a shuffle-free filter. Each of those files is
        filtered separately, which preserves its key range and sort order.
        """
        with self.exclusive():
            manifest = self._pointer()
            sizes = self._file_sizes()
            rewrite_paths = [file for file in sizes if basename(file) in file_names]
            df = transform(
                self._read(rewrite_paths, StructType.fromJson(manifest.schema))
            )
            if columns := manifest.clustered_by:
                bytes_per_file = min(
                    sum(sizes.values()) / len(sizes), _TARGET_FILE_BYTES
                )
                num_partitions = max(
                    round(sum(map(sizes.get, rewrite_paths)) / bytes_per_file)
                    + extra_files,
                    1,
                )
                df = df.repartitionByRange(
                    num_partitions, *columns
                ).sortWithinPartitions(*columns)
            new_folders = [self._write(df)]
            for names, row_filter in file_filters:
                paths = [file for file in sizes if basename(file) in names]
                per_file_df = self._read_apart(
                    paths, StructType.fromJson(manifest.schema)
                )
                new_folders.append(self._write(row_filter(per_file_df)))
                rewrite_paths += paths
            return self._swap(sizes, rewrite_paths, *new_folders)

    def compact(self, small_file_bytes: int | None = None) -> FileChanges:
        """Compact small files, preserving clustering and verifying the row count before commit."""
        if small_file_bytes is None:
            small_file_bytes = get_setting(self.spark, SMALL_FILE_BYTES)
        with self.exclusive():
            manifest = self._pointer()
            sizes = self._file_sizes()
            small_files = [
                file for file, size in sizes.items() if size < small_file_bytes
            ]
            if len(small_files) < 2:
                return self.unchanged()
            df = self._read(small_files, StructType.fromJson(manifest.schema))
            columns = manifest.clustered_by
            expected_count = df.count()
            folder = self._write(
                clustered(df, columns, row_count=expected_count)
                if columns
                else df.hint("rebalance")
            )
            actual_count = self._read([folder], df.schema).count()
            if actual_count != expected_count:
                raise RowLossError(
                    f"{self.name}: compaction wrote {actual_count} of {expected_count} rows"
                )
            return self._swap(sizes, small_files, folder)

    def unchanged(self) -> FileChanges:
        """Return the file counts for a no-op."""
        return FileChanges(len(self._file_sizes()), 0, 0)

    def copy_from(self, source_table: Table, version: int | None = None) -> None:
        """Shallow-clone a version of a table in the same warehouse, without copying data.

        Pass this table and an earlier version to roll back.
        """
        manifest = source_table._pointer(version)
        paths = [
            relpath(f"/{source_table.name}/{path}", f"/{self.name}")
            for path in manifest.paths
        ]
        with self.exclusive():
            self._publish(replace(manifest, paths=paths))

    def _pointer(self, version: int | None = None) -> _Manifest:
        resolved_version = self.version() if version is None else version
        if resolved_version == 0:
            return _Manifest()
        return _Manifest(
            **json.loads((self._versions / f"{resolved_version:010}.json").read_text())
        )

    def _publish(self, manifest: _Manifest) -> None:
        temp_file = self._versions / f"draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(manifest)))
        temp_file.move_to(self._versions / f"{self.version() + 1:010}.json")
        for name in self._views.names():
            self._point(
                CatalogView(**json.loads((self._views / name).read_text())), manifest
            )

    def _point(self, view: CatalogView, manifest: _Manifest) -> None:
        paths = [normpath(f"{self.name}/{path}") for path in manifest.paths]
        schema = StructType.fromJson(manifest.schema)
        view.point_at(self.spark, unquote(self._root.uri()), paths, schema)

    def _write(self, df: DataFrame) -> str:
        folder = _DATA_PREFIX + uuid.uuid4().hex
        write_parquet(df, f"{self._folder.path}/{folder}")
        return folder

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self._folder.path}/{p}" for p in paths)
        )

    def _read_apart(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read at most one file per task, cloning the session to preserve the caller's config."""
        session = clone_session(self.spark)
        session.conf.unset("spark.sql.files.maxPartitionNum")
        for name in ("maxPartitionBytes", "openCostInBytes"):
            session.conf.set(f"spark.sql.files.{name}", _TARGET_FILE_BYTES)
        return session.read.schema(schema).parquet(
            *(f"{self._folder.path}/{p}" for p in paths)
        )

    def _file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each current file, keyed by table-relative path."""
        manifest_paths = set(self._pointer().paths)
        return {
            f"{folder}/{name}": size
            for folder in self.data_folders()
            for name, size in (self._folder / folder).sizes().items()
            if name.endswith(".parquet")
            and (folder in manifest_paths or f"{folder}/{name}" in manifest_paths)
        }

    def _swap(
        self,
        current_files: Collection[str],
        removed_files: Collection[str],
        *new_folders: str,
    ) -> FileChanges:
        """Commit new folders in place of removed files, listing untouched folders as one entry each."""
        affected_folders = set(map(dirname, removed_files))
        retained_files = set(current_files).difference(removed_files)
        paths = {
            file if dirname(file) in affected_folders else dirname(file)
            for file in retained_files
        }
        self._publish(replace(self._pointer(), paths=[*sorted(paths), *new_folders]))
        written_count = sum(
            len((self._folder / folder).names()) for folder in new_folders
        )
        changes = FileChanges(len(retained_files), len(removed_files), written_count)
        log.info("%s: kept %d files and rewrote %d as %d", self.name, *changes)
        return changes


def _merge_schema(schema: StructType, df: DataFrame) -> StructType:
    """Add new columns from ``df``, rejecting type changes that would make the table unreadable."""
    for name, data_type in df.dtypes:
        if (
            name in schema.names
            and (existing_type := schema[name].dataType.simpleString()) != data_type
        ):
            raise SchemaMismatchError(name, existing_type, data_type)
    return StructType(
        [*schema, *(column for column in df.schema if column.name not in schema.names)]
    )
