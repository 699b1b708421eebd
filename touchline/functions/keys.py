"""Surrogate keys.

Each key is a hash of the business key, so facts and dimensions derive the same key without a
join and foreign keys stay valid across rebuilds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, md5

from touchline.functions.expressions import quoted

SEPARATOR = "||"


def serialize_key(*columns: str) -> Column:
    """Serialize a business key to a string.

    A null single-column key stays null. In a composite key, nulls become empty strings so that
    (null, 2023) and (2023, null) remain distinct.
    """
    if len(columns) == 1:
        return expr(f"string({columns[0]})")
    key_parts = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return expr(f"concat_ws('{SEPARATOR}', {key_parts})")


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the serialized business key."""
    return md5(serialize_key(*columns))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit hash for comparing row versions without shuffling full rows.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed too.
    """
    hash_args = ", ".join(
        f"{quoted(column)}, {quoted(column)} IS NULL" for column in columns
    )
    return expr(f"xxhash64({hash_args})")


def legacy_composite_key(*columns: str) -> Column:
    """Return the composite key used by legacy match facts, retained only for migration.

    The separator is a prefix rather than a delimiter, so (1, 12023) and (11, 2023) collide.
    """
    key_parts = ", ".join(f"string({column})" for column in columns)
    return expr(f"md5(concat('{SEPARATOR}', {key_parts}))")
