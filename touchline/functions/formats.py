"""Strict decoding of file bytes, CSV lines and JSON lines.

Spark's file readers assume one encoding and one header per read and tolerate malformed input.
Both vary between the feeds' files, and malformed lines must be detected rather than repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, get, size, transform, when

# Two-byte code units with no unpaired high or low surrogates.
_WELL_FORMED_UTF16LE = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"

# Possessive quantifiers keep matching iterative, avoiding a stack overflow on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def sniff_encoding(content: str) -> Column:
    """Detect 'UTF-16LE' or 'UTF-8-BOM' from the byte-order mark, defaulting to 'UTF-8'."""
    return expr(f"""
        CASE WHEN substring({content}, 1, 2) = X'FFFE' THEN 'UTF-16LE'
             WHEN substring({content}, 1, 3) = X'EFBBBF' THEN 'UTF-8-BOM'
             ELSE 'UTF-8' END""")


def decode_text(content: str, encoding: str) -> Column:
    """Decode the bytes after the byte-order mark, returning null if any are invalid.

    ``decode`` raises on malformed UTF-16, so the bytes are first validated with a regex, read as
    ISO-8859-1 to get one character per byte.
    """
    return expr(f"""
        CASE {encoding}
          WHEN 'UTF-8' THEN try_validate_utf8(string({content}))
          WHEN 'UTF-8-BOM' THEN try_validate_utf8(string(substring({content}, 4)))
          ELSE if(decode({content}, 'ISO-8859-1') RLIKE r'{_WELL_FORMED_UTF16LE}',
                  decode(substring({content}, 3), 'UTF-16LE'), NULL)
        END""")


def split_lines(text: str) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return expr(rf"split(replace({text}, '\r\n', '\n'), r'\n')")


def first_line(text: str) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return expr(
        rf"nullif(regexp_extract({text}, r'\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)'), '')"
    )


def parse_csv_fields(line: str) -> Column:
    """Parse a CSV line into unquoted fields, returning null for a misplaced or unclosed quote."""
    return expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z'
             THEN transform(
               regexp_extract_all(',' || {line}, r',({_CSV_FIELD})'),
               field -> if(startswith(field, '"'),
                           replace(substring(field, 2, length(field) - 2), '""', '"'), field))
        END""")


def parse_json_fields(line: str, schema: str) -> Column:
    """Parse a JSON object, setting only the fields that do not match ``schema`` to null."""
    return from_json(line, schema, _STRICT_JSON)


def parse_json_object(line: str, schema: str = "") -> Column:
    """Parse a line, returning null unless it is exactly one JSON object matching ``schema``.

    ``from_json`` ignores trailing content after the first value. The line is therefore parsed as
    the first element of a two-element array, and is valid only if the parser reaches the second
    element, a checksum of the line.
    """
    checksum = f"string(xxhash64({line}))"
    item_schema = ", ".join(filter(None, [schema, "_checksum string"]))
    parsed = from_json(
        expr(
            f"""'{{"items":[' || {line} || ',{{"_checksum":' || {checksum} || '}}]}}'"""
        ),
        f"items array<struct<{item_schema}>>, _error string",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "_error"},
    )

    def extract_record(document: Column) -> Column:
        items = document["items"]
        is_complete = (size(items) == 2) & (
            get(items, 1)["_checksum"] == expr(checksum)
        )
        return when(document["_error"].isNull() & is_complete, get(items, 0))

    # Bind the parsed value to a lambda variable so that the line is parsed only once.
    return transform(array(parsed), extract_record)[0]
