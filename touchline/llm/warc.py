"""Read and write web pages as a sharded, byte-for-byte reproducible WARC archive.

Records are range-partitioned and sorted by page id, one task writes each range, and files are
rolled by compressed size. Each file is written to a temporary path and renamed using its content
hash, which makes task retries idempotent. The manifest is committed last, and readers open only
the files it lists.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, length, lit, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.expressions import named_exprs
from touchline.llm.rows import (
    column,
    sample_range_bounds,
    range_partition_id,
    sort_key,
    sanitize_text,
)
from touchline.llm.warc_records import (
    CorruptArchiveError,
    Page,
    build_warcinfo_record,
    build_page_record,
    read_captures,
)
from touchline.llm.workers import prepare_workers
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.sources.files import Location, write_parquet
from touchline.sources.scratch import materialize

MAX_FILE_BYTES = 1_000_000_000
MIN_REVISIT_BYTES = 1000
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_DIR = "_manifest"
_TEMP_DIR = "_temporary"
_COMPRESSION_LEVEL = 5
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "pages": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    shards: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one gzipped record per row to a directory shared by all executors; return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes
    a response and the rest become revisits. Rows tied for that id are all responses, and null ids
    rank lowest. Null html becomes an empty payload, a null url becomes 'about:blank', and characters
    invalid in a header are percent-encoded. Other columns are ignored. Empty input writes no WARC files.

    ``shards`` defaults to the session's shuffle partitions. A file exceeds ``max_file_bytes`` only
    if a single page does. Raises ``FileExistsError`` if the directory already has a manifest.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    archive_dir = Location(spark, path)
    if (archive_dir / _MANIFEST_DIR).exists():
        raise FileExistsError(f"{path} already holds an archive")
    records = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        sanitize_text(url_column).alias("url"),
        coalesce(column(html_column).cast("string"), lit(""))
        .cast("binary")
        .alias("payload"),
    )
    records = records.withColumn("digest", sha1("payload"))
    records = records.withColumn("key", sort_key(col("page_id"), col("digest")))
    index = materialize(records.withColumn("size", length("payload")).drop("payload"))

    # Union and sort the revisit markers with the pages so that payloads are shuffled only once.
    bounds = sample_range_bounds(
        index, shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_records = (
        union_all([records.drop("digest"), _find_revisits(index, min_revisit_bytes)])
        .withColumn("shard", range_partition_id(col("key"), bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", asc_nulls_first("url"))
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _ShardWriter(archive_dir.uri(), max_file_bytes, date)
    temp_manifest = archive_dir / f"{_TEMP_DIR}/manifest-{uuid.uuid4().hex}"
    write_parquet(
        sorted_records.mapInArrow(writer.write, from_arrow_schema(_MANIFEST_SCHEMA)),
        temp_manifest.path,
    )
    temp_manifest.move_to(archive_dir / _MANIFEST_DIR)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each archive file's name, size, SHA-256, page count, and first and last page id."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{path}/{_MANIFEST_DIR}"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page, with the ``Capture`` fields and the source ``file``.

    Files are streamed, and a task fails on a digest or page count mismatch.
    """
    prepare_workers(spark)
    manifest = read_manifest(spark, path)
    num_files, total_bytes = manifest.agg(
        *named_exprs(files="count(*)", size="coalesce(sum(bytes), 0)")
    ).first()
    num_tasks = min(
        num_files,
        max(total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism),
    )
    reader = partial(_read_files, Location(spark, path).uri())
    return manifest.repartition(max(num_tasks, 1)).mapInArrow(
        reader, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def restore_pages(captures: DataFrame) -> DataFrame:
    """Return (page_id, url, html) per capture, resolving each revisit's html from its response."""
    responses = captures.where("record_type = 'response'")
    row_number = F.row_number().over(
        Window.partitionBy("payload_digest").orderBy("record_id")
    )
    payloads = responses.select(
        "payload_digest", "payload", row_number.alias("copy")
    ).where("copy = 1")
    revisits = captures.where("record_type = 'revisit'").drop("payload")
    restored = union_all([responses, lookup_join(revisits, payloads, "payload_digest")])
    return restored.selectExpr("page_id", "url", "string(payload) AS html")


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return a (key, original) revisit marker for each page that duplicates another's payload."""
    large_pages = index.where(f"size >= {min_bytes}")
    originals = large_pages.groupBy("digest").agg(
        *named_exprs(original="max(struct(page_id, url))", copies="count(*)")
    )
    duplicates = lookup_join(
        large_pages, originals.where("copies > 1"), "digest", "inner"
    )
    return duplicates.where("NOT (page_id <=> original.page_id)").select(
        "key", "original"
    )


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    max_file_bytes: int
    date: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            yield _to_record_batch(
                list(self._roll_files(shard, self._members(shard_rows))),
                _MANIFEST_SCHEMA,
            )

    def _members(self, rows: Iterator[dict]) -> Iterator[tuple[int | None, bytes]]:
        """Yield each page's id and gzip member. Revisit markers must directly precede their pages."""
        for _, key_rows in groupby(rows, lambda row: row["key"]):
            original = None
            for page, page_rows in groupby(
                key_rows, lambda row: Page(row["page_id"], row["url"])
            ):
                for occurrence, row in enumerate(page_rows):
                    if row["original"]:
                        original = Page(**row["original"])
                    else:
                        record = build_page_record(
                            page, occurrence, row["payload"], original, self.date
                        )
                        yield page.page_id, _gzip_record(record)

    def _roll_files(self, shard: int, members: Iterator[tuple]) -> Iterator[tuple]:
        fs, archive_dir = _resolve_filesystem(self.uri)
        fs.create_dir(f"{archive_dir}/{_TEMP_DIR}")
        page_id, member = next(members)
        file_index = 0
        while member:
            stem = f"part-{shard:06}-{file_index:04}"
            temp_path = f"{archive_dir}/{_TEMP_DIR}/{stem}-{uuid.uuid4().hex}"
            warcinfo = _gzip_record(
                build_warcinfo_record(
                    f"{stem}-{hashlib.sha1(member).hexdigest()}", self.date
                )
            )
            digest = hashlib.sha256(warcinfo)
            num_pages = 0
            first_id = page_id
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                size = file.write(warcinfo)
                while member and (
                    not num_pages or size + len(member) <= self.max_file_bytes
                ):
                    digest.update(member)
                    size, num_pages, last_id = (
                        size + file.write(member),
                        num_pages + 1,
                        page_id,
                    )
                    page_id, member = next(members, (None, None))
            file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
            fs.move(temp_path, f"{archive_dir}/{file_name}")
            yield file_name, size, digest.hexdigest(), num_pages, first_id, last_id
            file_index += 1


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = _resolve_filesystem(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes, num_pages = [], 0, 0
        with fs.open_input_stream(
            f"{archive_dir}/{entry['file']}", compression="gzip"
        ) as file:
            for capture in read_captures(io.BufferedReader(file, 1 << 20)):
                rows.append((*capture, entry["file"]))
                buffered_bytes, num_pages = (
                    buffered_bytes + capture.payload_bytes + len(capture.record_id),
                    num_pages + 1,
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(rows, _CAPTURE_SCHEMA)
                    rows, buffered_bytes = [], 0
        if num_pages != entry["pages"]:
            raise CorruptArchiveError(
                f"{entry['file']} has {num_pages} pages, not {entry['pages']}"
            )
        yield _to_record_batch(rows, _CAPTURE_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return FileSystem.from_uri("/" + unquote(uri.removeprefix("file:")).lstrip("/"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _gzip_record(record: bytes) -> bytes:
    return zlib.compress(record, _COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
