"""Helpers for building SQL expressions and columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per SQL expression, e.g. ``named_exprs(total="sum(goals)")``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def prevent_inlining(expensive_expr: Column) -> Column:
    """Wrap an expression, preserving its value, so Spark does not inline it into later filters."""
    return explode_outer(array(expensive_expr))


def quoted(column: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_label(index: str, labels: Iterable[str]) -> str:
    """Return SQL that maps a zero-based index to its label. Indexes are cheaper to shuffle."""
    return f"elt({index} + 1, {', '.join(map(text_literal, labels))})"


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)


def concat_matching_names(conditions: dict[str, str]) -> str:
    """Return SQL for a sorted, comma-separated list of the names whose condition is true."""
    names = ", ".join(
        f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
    )
    return f"concat_ws(',', {names})"
