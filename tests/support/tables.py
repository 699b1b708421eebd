"""Helpers for building input tables from Python values and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.frames import create_small_dataframe
from touchline.sources.schemas import EVENT_ARRAY_SCHEMA, TABLE_SCHEMAS, to_ddl

_ID_NAME_STRUCT = pa.struct({"id": pa.string(), "name": pa.string()})
_EVENT_STRUCT = pa.struct(
    {
        "id": pa.string(),
        "time": pa.struct({"elapsed": pa.int32(), "extra": pa.int32()}),
        **dict.fromkeys(["team", "player", "assist"], _ID_NAME_STRUCT),
        **dict.fromkeys(["type", "detail", "comments"], pa.string()),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    EVENT_ARRAY_SCHEMA: pa.list_(_EVENT_STRUCT),
}

# Stale surrogate key columns in the silver layer, which the jobs must ignore.
_STALE_KEYS = {
    "silver_teams": {"team_sk": "string"},
    "silver_stadiums": {"stadium_sk": "string"},
    "silver_tournaments": {"tournament_sk": "string"},
    "silver_players": {"player_sk": "string"},
}


def day(number: float) -> datetime:
    """Return midnight on the given day of May 2023; fractional or out-of-range days act as offsets."""
    return datetime(2023, 4, 30) + timedelta(days=number)


def make_match(match_id, home=1, away=2, score=(1, 0), **others) -> dict:
    """Build a row for a finished 2023 match in tournament 10, dated ``day(match_id)``."""
    return {
        "match_id": match_id,
        "home_team_id": home,
        "away_team_id": away,
        "home_team_goals": score[0],
        "away_team_goals": score[1],
        "tournament_id": 10,
        "match_season_year": 2023,
        "match_date": day(match_id or 0),
        "is_finished": True,
        "ingestion_date": day(1),
        **others,
    }


def event(event_id, match_id=1, **others) -> dict:
    """Build an event row, defaulting to a goal by player 7 of team 1."""
    return {
        "event_sk": event_id,
        "match_src_id": match_id,
        "team_id": 1,
        "player_id": "7",
        "minute": 10,
        "extra_time": 0,
        "match_minute_abs": 10,
        "event_type": "Goal",
        "event_detail": "Normal Goal",
        "source_file": "events.json",
        "ingestion_date": day(1),
        **others,
    }


def make_landing_file(
    path: str, feed: str, content: bytes | str, on: float = 1
) -> dict:
    """Build a landing table row, encoding string content as UTF-8."""
    data = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "feed": feed, "delivered_at": day(on), "content": data}


def encode_utf16(text: str) -> bytes:
    return b"\xff\xfe" + text.encode("utf-16-le")


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with nulls."""
    columns = TABLE_SCHEMAS[table]
    return create_small_dataframe(
        spark, [tuple(map(row.get, columns)) for row in rows], to_ddl(columns)
    )


def write_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    columns = TABLE_SCHEMAS[table] | _STALE_KEYS.get(table, {})
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every input table as ``files`` Parquet files and return the source directory.

    Tables not provided in ``tables`` are written empty.
    """
    for table in TABLE_SCHEMAS:
        for part in range(files):
            rows = tables.get(table, [])[part::files]
            write_file(
                folder / f"{table}.parquet" / f"part-{part}.parquet", table, rows
            )
    return str(folder)


def read_rows(source: str, table: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def query_duckdb(source: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Query the input tables with DuckDB."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            table
        )
    return connection.sql(sql)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same SparkContext whose settings do not affect other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
