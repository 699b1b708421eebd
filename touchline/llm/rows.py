"""Row-level helpers for DataFrames that may have arbitrary extra columns and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    split,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from touchline.functions.expressions import prevent_inlining, quoted
from touchline.operators.frames import temp_column_name
from touchline.operators.joins import lookup_join

_SAMPLES_PER_RANGE = 32


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def row_digest(df: DataFrame, text_column: str) -> Column:
    """Return an MD5 hash of the whole row, to distinguish rows with null or duplicate ids."""
    other_columns = [column(name) for name in df.columns if name != text_column]
    return md5(to_json(struct(md5(column(text_column).cast("string")), *other_columns)))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    struct_column = temp_column_name(df, "result")
    return _flatten_struct(
        df.withColumn(struct_column, prevent_inlining(struct_expr)), struct_column
    )


def left_join_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add its other columns, null if unmatched.

    Existing columns with the same names are replaced. The join key may be arbitrarily skewed.
    """
    join_key = temp_column_name(df, "key")
    struct_column = temp_column_name(df, "result")
    packed = lookup_df.select(
        col("key").alias(join_key),
        struct(*lookup_df.drop("key").columns).alias(struct_column),
    )
    return _flatten_struct(
        lookup_join(df.withColumn(join_key, key), packed, join_key).drop(join_key),
        struct_column,
    )


def sort_key(value: Column, tie_break: Column) -> Column:
    """Build a string key that sorts by integer ``value``, nulls last, then by hex ``tie_break``."""
    hex_digits = lpad(F.hex(value.cast("bigint").bitwiseXOR(lit(-(1 << 63)))), 16, "0")
    return concat(coalesce(hex_digits, lit("null")), tie_break)


def sample_range_bounds(keys: DataFrame, num_ranges: int) -> list[str]:
    """Return ``key`` boundaries that split the rows into at most ``num_ranges`` balanced ranges.

    The boundaries come from a hash-based sample of a few dozen keys per range. Unlike those of
    ``repartitionByRange``, they are deterministic and independent of the input partitioning.
    """
    modulus = max(keys.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sampled_df = keys.select("key").where(xxhash64("key") % modulus == 0).distinct()
    sample = sorted(row.key for row in sampled_df.collect())
    indices = {len(sample) * step // num_ranges for step in range(1, num_ranges)} - {0}
    return sorted({sample[index] for index in indices})


def range_partition_id(key: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted ``bounds`` at or below a ``sort_key`` value, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = split(lit(",".join(bounds)), ",")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            key >= try_element_at(bounds_array, index + step), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    fields = df.schema[struct_column].dataType.names
    return df.withColumns({name: col(struct_column)[name] for name in fields}).drop(
        struct_column
    )
