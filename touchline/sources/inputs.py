"""Readers for input tables.

A source is a directory containing ``<table>.parquet`` (a file or a directory) for each table, a
warehouse written by upstream jobs, or ``catalog:<namespace>`` for tables in the session catalog.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.errors import MissingColumnsError
from touchline.functions.expressions import quoted
from touchline.session import run_concurrently
from touchline.sources.schemas import SILVER_TABLES, TABLE_SCHEMAS
from touchline.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"

_SOURCE_TYPE_KEY = "delivered_as"


def table_path(source: str, name: str) -> str:
    """Return the path of a table in a source directory."""
    return f"{source}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    elif (warehouse_table := Warehouse(spark, source).table(name)).exists():
        df = warehouse_table.read()
    else:
        df = spark.read.parquet(table_path(source, name))
    return conform_to_schema(df, name)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Return input tables in the requested order, listing their files concurrently."""
    return run_concurrently(
        spark, (partial(read_table, spark, source, name) for name in names)
    )


def read_tables_by_name(
    spark: SparkSession, source: str, *names: str
) -> dict[str, DataFrame]:
    """Read input tables into a dict keyed by table name."""
    return dict(zip(names, read_tables(spark, source, *names), strict=True))


def read_silver(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the six silver tables into a dict keyed by table name."""
    return read_tables_by_name(spark, source, *SILVER_TABLES)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns to their declared types, keeping extra columns and raising on missing ones."""
    expected_types = TABLE_SCHEMAS[name]
    actual_types = dict(df.dtypes)
    missing_columns = [
        column for column in expected_types if column not in actual_types
    ]
    if missing_columns:
        raise MissingColumnsError(f"{name} lacks {', '.join(missing_columns)}")
    columns_to_cast = {
        column
        for column, data_type in expected_types.items()
        if actual_types[column] != data_type
    }

    def cast_if_needed(column: str) -> Column:
        value = col(quoted(column))
        if column not in columns_to_cast:
            return value
        return value.cast(expected_types[column]).alias(
            column, metadata={_SOURCE_TYPE_KEY: actual_types[column]}
        )

    return df.select(*map(cast_if_needed, actual_types)) if columns_to_cast else df


def get_source_types(df: DataFrame) -> dict[str, str]:
    """Return an input table's stored column types, before any casts by ``conform_to_schema``."""
    return {
        field.name: field.metadata.get(_SOURCE_TYPE_KEY, field.dataType.simpleString())
        for field in df.schema
    }
