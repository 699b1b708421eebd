"""Cleaning and type casting of raw strings. Unparseable values become null instead of raising.

Patterns end in ``\\z`` because ``$`` would also match before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings that the feeds use for a missing value.
NULL_MARKERS = ("", "NULL", "N/A", "-")

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def is_digits(column: str) -> str:
    """Return a SQL predicate that matches non-empty strings containing only ASCII digits."""
    return rf"{column} RLIKE r'\A[0-9]+\z'"


def clean_text(column: str) -> Column:
    """Trim surrounding spaces and convert null markers to null."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"if(trim({column}) IN ({markers}), NULL, trim({column}))")


def clean_miscoded_text(column: str) -> Column:
    """Remove NULs and byte-order marks left by incorrect decoding, then apply ``clean_text``."""
    return clean_text(rf"replace(replace({column}, '\u0000'), '\uFEFF')")


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse a string of ASCII digits as ``data_type``."""
    return expr(f"if({is_digits(column)}, try_cast({column} AS {data_type}), NULL)")


def parse_whole_number(column: str, data_type: str = "int") -> Column:
    """Like ``parse_integer``, also accepting the '.0' that spreadsheets append."""
    return expr(
        rf"try_cast(regexp_extract({column}, r'\A([0-9]+)(?:\.0)?\z') AS {data_type})"
    )


def parse_measure(column: str) -> Column:
    """Extract the first integer from a measurement such as '181 cm'."""
    return expr(f"try_cast(regexp_extract({column}, '[0-9]+', 0) AS int)")


def parse_flag(column: str) -> Column:
    """Parse 'true' or 'false' as a boolean."""
    return expr(f"CASE {column} WHEN 'true' THEN true WHEN 'false' THEN false END")


def parse_date(column: str) -> Column:
    """Parse a date in strict YYYY-MM-DD format."""
    return expr(rf"if({column} RLIKE r'\A{_DATE}\z', try_cast({column} AS date), NULL)")


def parse_utc_time(column: str) -> Column:
    """'2021-05-30T16:00:00-03:00' or '30/05/2021 19:00' (already UTC) as a zoneless UTC time.

    The offset is subtracted as an interval, so the session's time zone plays no part.
    """
    return expr(rf"""
        CASE
          WHEN {column} RLIKE r'\A{_DATE}T{_HOUR_MINUTE}:[0-5][0-9][+-]{_HOUR_MINUTE}\z'
          THEN try_cast(left({column}, 19) AS timestamp_ntz)
             - try_cast(right({column}, 6) AS INTERVAL HOUR TO MINUTE)
          WHEN {column} RLIKE r'\A[0-9]{{2}}/[0-9]{{2}}/(?!0000)[0-9]{{4}} {_HOUR_MINUTE}\z'
          THEN try_cast(regexp_replace({column}, '(..)/(..)/(....)', '$3-$2-$1') AS timestamp_ntz)
        END""")
