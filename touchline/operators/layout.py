"""Repartitioning and clustering to bound task size and enable data skipping in reads and merges."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from touchline.functions.expressions import named_exprs
from touchline.session import ROWS_PER_TASK, clone_session, get_setting

_MAX_BITS = 10
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int, ranges: bool = False
) -> DataFrame:
    """Repartition by key into partitions of bounded size, given an approximate ``row_count``.

    This replaces the shuffle of a downstream grouping step. It suits high-cardinality keys, where
    partial aggregation saves nothing and holds a whole scan partition in memory. ``ranges`` uses
    range partitioning, which costs a sampling pass. Small inputs are returned unchanged.
    """
    if not (num_partitions := estimate_partition_count(rows, row_count)):
        return rows
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if ranges
        else rows.repartition(num_partitions, *keys)
    )


def estimate_partition_count(rows: DataFrame, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if session defaults suffice."""
    spark = rows.sparkSession
    num_partitions = ceil(row_count / get_setting(spark, ROWS_PER_TASK))
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def with_scaled_shuffle_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Return the same rows, with downstream shuffles sized by ``estimate_partition_count``.

    Unlike ``repartition_by_size``, this lets Spark plan the shuffles, so partial aggregation and
    skew handling still apply. The caller's session is not modified.
    """
    num_partitions = estimate_partition_count(rows, row_count)
    if not num_partitions or num_partitions <= int(
        rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)
    ):
        return rows
    session = clone_session(rows.sparkSession)
    session.conf.set(_SHUFFLE_PARTITIONS_CONF, num_partitions)
    # A query plan runs in the session of its leftmost DataFrame.
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return session.range(1).select(*null_columns).limit(0).union(rows)


def clustered(
    rows: DataFrame, columns: Sequence[str], distinct: bool = False, row_count: int = 0
) -> DataFrame:
    """Range-partition and sort by ``columns``, using the session's shuffle partition count.

    ``distinct`` also drops exact duplicates without an extra shuffle. Given an approximate
    ``row_count``, a large table gets partitions of bounded size instead.
    """
    num_partitions = estimate_partition_count(rows, row_count)
    partitioned_df = rows.repartitionByRange(
        *([num_partitions] if num_partitions else []), *columns
    )
    return (
        partitioned_df.distinct() if distinct else partitioned_df
    ).sortWithinPartitions(*columns)


def repartition_by_z_order(
    rows: DataFrame, columns: Sequence[str], num_files: int
) -> DataFrame:
    """Z-order the rows by numeric columns into ``num_files`` evenly sized partitions.

    Each column is first mapped to a quantile bucket, so ids in the billions and a dozen seasons
    carry equal weight, and each file covers a narrow range of every column. The original columns
    break ties, so rows that share a frequent Z-value can span several files.
    """
    bits = min(ceil(log2(num_files) / len(columns)) + 2, _MAX_BITS)
    probabilities = [step / 2**bits for step in range(1, 2**bits)]
    bounds = rows.approxQuantile(list(columns), probabilities, 0.25 / 2**bits)
    bucket_exprs = {
        f"_quantile_{index}": _quantile_bucket_sql(column, bounds[index], bits)
        for index, column in enumerate(columns)
    }
    z_value_sql = " + ".join(
        f"shiftleft(bigint(getbit({name}, {bit})), {bit * len(columns) + index})"
        for bit in range(bits)
        for index, name in enumerate(bucket_exprs)
    )
    return (
        rows.select("*", *named_exprs(**bucket_exprs))
        .withColumn("_curve", expr(z_value_sql))
        .repartitionByRange(num_files, "_curve", *columns)
        .sortWithinPartitions("_curve", *columns)
        .drop("_curve", *bucket_exprs)
    )


def compute_file_stats(table_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and per-column min and max for each file of a stored table."""
    min_max_exprs = {
        f"{func}_{name}": f"{func}({name})"
        for name in columns
        for func in ("min", "max")
    }
    return table_df.groupBy(*named_exprs(file_name="_metadata.file_name")).agg(
        *named_exprs(row_count="count(*)", **min_max_exprs)
    )


def _quantile_bucket_sql(column: str, bounds: Sequence[float], bits: int) -> str:
    """Build SQL that counts the sorted bounds <= the value by binary search; null maps to 0."""
    if not bounds:
        return "0"
    bounds_sql = ", ".join(f"{bound!r}D" for bound in bounds)
    steps_sql = ", ".join(str(2**bit) for bit in reversed(range(bits)))
    return f"""aggregate(array({steps_sql}), 0, (found, step) ->
        if({column} >= element_at(array({bounds_sql}), found + step), found + step, found))"""
