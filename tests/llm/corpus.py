"""Helpers for building small document tables in tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two words",
    "12345 !!! 6,7",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße J\u030c",
    "no\u00a0break\u2003em\x1cfile\x85next\x00nul\ufeffmark",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "it's we'RE  don't\n\n  indented\\back \"quoted\"",
    "a" * 20_000,
    "the same line again\n" * 15_000,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential ids starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add string columns with the given names, plus names that may collide with internal ones."""
    internal_columns = (
        "key",
        "node",
        "_key",
        "_row",
        "_ROW_",
        "_result",
        "_lookup_0",
        "odd.`name",
    )
    return df.withColumns(
        {name: lit("clash") for name in (*internal_columns, *columns)}
    )


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending doc_id order."""
    return [
        row[column]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def generate_text(
    num_words: int, seed: int, syllables: str = "ba do ki lu me no pa ri so tu"
) -> str:
    """Generate text from random words of one to three syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fetch_duckdb_rows(source_dir: str, table: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``source_dir`` and return the rows."""
    connection = duckdb.connect()
    connection.register(table, pq.read_table(f"{source_dir}/{table}.parquet"))
    return connection.sql(sql).fetchall()
