"""Document fingerprints and containment scores based on content-defined chunking.

Chunk boundaries come from a rolling gear hash of the last 16 bytes, so an insertion changes only
nearby chunks. Chunk sizes are normalized as in FastCDC (Xia et al., 2016): the boundary condition
is stricter before the target size than after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from touchline.llm.rows import column, sanitize_text
from touchline.llm.workers import make_batch_udf

TARGET_CHUNK_BYTES = 64

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_WINDOW_BYTES = 16
_SHIFT = 32 // _WINDOW_BYTES
_CHUNK_SIZE_FACTOR = 4
_LENGTH_BITS = 16


def compare_texts(
    df: DataFrame,
    text_column: str,
    other_columns: Sequence[str] = (),
    normal_bytes: int = TARGET_CHUNK_BYTES,
) -> DataFrame:
    """Fingerprint the text columns and score the containment of ``text_column`` in each other one.

    Adds ``<column>_fingerprint`` for every text column and ``near_<column>`` for ``other_columns``,
    replacing existing columns with those names. Null text is treated as empty. Rows are processed
    independently, so duplicates are preserved and there is no shuffle.
    """
    output_names = {
        name: f"{name}_fingerprint" for name in (text_column, *other_columns)
    }
    fingerprinted = df.withColumns(
        {dst: chunk_fingerprint(src, normal_bytes) for src, dst in output_names.items()}
    )
    fingerprint = column(output_names[text_column])
    return fingerprinted.withColumns(
        {
            f"near_{name}": containment(fingerprint, column(output_names[name]))
            for name in other_columns
        }
    )


def chunk_fingerprint(
    text_column: str, normal_bytes: int = TARGET_CHUNK_BYTES
) -> Column:
    """Return the distinct chunk hashes of the full text as a sorted array of bigints.

    Each value packs a 47-bit digest with the chunk's UTF-8 byte length in the low 16 bits. Equal
    texts have equal fingerprints, and null or empty text yields an empty array. Chunk sizes range
    from a quarter of ``normal_bytes`` to four times it, though the last chunk may be shorter.
    A shared passage is detected only if it spans a full chunk, so use a small size for short texts.
    """
    if not _WINDOW_BYTES <= normal_bytes < (1 << _LENGTH_BITS) // _CHUNK_SIZE_FACTOR:
        raise ValueError("normal_bytes must be from 16 to 16,383")
    fingerprint_udf = make_batch_udf(
        partial(_fingerprint_batch, normal_bytes), "array<bigint>"
    )
    return fingerprint_udf(sanitize_text(text_column))


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the fraction (0 to 1) of a fingerprint's bytes in chunks shared with ``other``.

    An empty fingerprint scores 1 against another empty fingerprint and 0 otherwise.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(fingerprint, other)),
        _sum_chunk_bytes(fingerprint),
    )
    return coalesce(ratio, (size(other) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a single string with 16 hex digits per chunk."""
    hex_chunks = transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def find_chunk_boundaries(
    data: bytes, normal_bytes: int = TARGET_CHUNK_BYTES
) -> list[int]:
    """Return the chunk boundary offsets, including 0 and ``len(data)``."""
    hashes = _gear_hashes(data)
    strict_matches = (
        hashes < (1 << 32) // (normal_bytes * _CHUNK_SIZE_FACTOR)
    ).tobytes()
    loose_matches = (hashes < (1 << 32) * _CHUNK_SIZE_FACTOR // normal_bytes).tobytes()
    min_bytes = normal_bytes // _CHUNK_SIZE_FACTOR
    max_bytes = normal_bytes * _CHUNK_SIZE_FACTOR
    boundaries, start = [], 0
    while start < len(data):
        boundaries.append(start)
        start = (
            strict_matches.find(1, start + min_bytes - 1, start + normal_bytes) + 1
            or loose_matches.find(1, start + normal_bytes, start + max_bytes) + 1
            or start + max_bytes
        )
    return [*boundaries, len(data)]


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 2) + gear[byte]`` at every byte, doubling the window each pass."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << (window_size * _SHIFT)
        window_size *= 2
    return hashes


def _fingerprint_batch(normal_bytes: int, texts: pa.Array) -> pa.Array:
    def hash_chunks(data: bytes) -> set[int]:
        return {
            xxh3_64_intdigest(data[start:end]) >> (_LENGTH_BITS + 1) << _LENGTH_BITS
            | (end - start)
            for start, end in pairwise(find_chunk_boundaries(data, normal_bytes))
        }

    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [sorted(hash_chunks(data)) for data in encoded], pa.list_(pa.int64())
    )


def _sum_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunks, zero, lambda total, chunk: total + chunk % (1 << _LENGTH_BITS)
    )
