"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts differ in few hash bits."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct
from xxhash import xxh64_intdigest

from touchline.llm.components import add_component_min_rank
from touchline.llm.hamming_trie import find_hamming_edges
from touchline.llm.rows import column, row_digest, sanitize_text
from touchline.llm.workers import make_batch_udf
from touchline.operators.frames import temp_column_name
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, including duplicates. A text with too few words forms a
    single shingle. Null or blank text has fingerprint 0.
    """
    return make_batch_udf(partial(_fingerprint_batch, shingle_words), "bigint")(
        sanitize_text(text_column)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of rows whose fingerprints differ in at most
    ``max_distance`` bits. Fingerprints are deduplicated before the self-join, so exact duplicates
    add no cost to it. All null and blank texts share one group. Rows with a duplicate or null id
    are grouped by their own text; ``component_id`` is null only if every id in the group is null.
    Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            column(id_column).alias("rank"),
            simhash(text_column, shingle_words).alias("node"),
        )
    )
    groups = _cluster_fingerprints(fingerprints, max_distance).drop("rank")
    return lookup_join(fingerprints, groups, "node").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the full row with the smallest id in each ``find_near_duplicate_groups`` group.

    Null ids sort last, and ties are broken by the row hash.
    """
    digest = row_digest(docs, text_column)
    doc_id = column(id_column)
    rank = struct(
        doc_id.isNull().alias("has_no_id"), doc_id.alias("id"), digest.alias("row")
    )
    fingerprints = materialize(
        docs.select(
            rank.alias("rank"), simhash(text_column, shingle_words).alias("node")
        )
    )
    key = temp_column_name(docs, "row")
    row_number_column = temp_column_name(docs, "copy")
    representatives = _cluster_fingerprints(fingerprints, max_distance).where(
        "rank.row = least.row"
    )
    # Each task drops duplicate rows before the single shuffle shared by the window and the join.
    numbered = docs.withColumn(key, digest).withColumn(
        row_number_column, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return (
        numbered.where(col(row_number_column) == 1)
        .join(representatives.select(col("least.row").alias(key)), key, "semi")
        .drop(key, row_number_column)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("rank").alias("rank")))
    return add_component_min_rank(nodes, find_hamming_edges(nodes, max_distance))


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        packed = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(packed, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )
