"""Pure-Python, line-by-line reference implementation of the landing rules, used to verify the jobs."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator
from datetime import date

from touchline.sources.landing import CSV_FEEDS


def detect_encoding(content: bytes) -> str:
    return "UTF-16LE" if content.startswith(b"\xff\xfe") else "UTF-8"


def text_of(content: bytes) -> str | None:
    try:
        return content.decode(detect_encoding(content)).removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None


def read_lines(file: dict) -> list[tuple[int, str]]:
    """Return the non-empty lines with their 1-based line numbers."""
    lines = re.split(r"\r?\n", text_of(file["content"]) or "")
    return [(line_number, line) for line_number, line in enumerate(lines, 1) if line]


def read_record_lines(file: dict) -> list[tuple[int, str]]:
    return read_lines(file)[1:] if file["feed"] in CSV_FEEDS else read_lines(file)


def get_files_in_arrival_order(files: list[dict], feed: str) -> list[dict]:
    feed_files = (file for file in files if file["feed"] == feed)
    return sorted(
        feed_files, key=lambda file: (file["delivered_at"], file["file_path"])
    )


def split_csv(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if its quoting is malformed.

    Quotes must either enclose a field or be escaped by doubling inside a quoted field.
    """
    state = "start"
    transitions = {
        "start": {'"': "quoted", ",": "start", None: "plain"},
        "plain": {'"': "broken", ",": "start", None: "plain"},
        "quoted": {'"': "closed", None: "quoted"},
        "closed": {'"': "quoted", ",": "start", None: "broken"},
        "broken": {None: "broken"},
    }
    for char in line:
        state = transitions[state].get(char, transitions[state][None])
    return None if state in ("broken", "quoted") else next(csv.reader([line]))


def parse_csv_records(
    files: list[dict], feed: str
) -> Iterator[tuple[str, int, str, dict | None]]:
    """Yield (path, line number, line, values by column or None if corrupt) in arrival order."""
    for file in get_files_in_arrival_order(files, feed):
        lines = read_lines(file)
        header = (
            [name.lower() for name in split_csv(lines[0][1]) or []] if lines else []
        )
        for line_number, line in lines[1:]:
            fields, values = split_csv(line), None
            if fields is not None and len(fields) == len(header):
                values = {name: fields[header.index(name)] or None for name in header}
            yield file["file_path"], line_number, line, values


def parse_json_records(
    files: list[dict], feed: str
) -> Iterator[tuple[str, int, str, dict | None]]:
    """Yield (path, line number, line, parsed object or None if corrupt) in arrival order."""
    for file in get_files_in_arrival_order(files, feed):
        for line_number, line in read_lines(file):
            try:
                document = json.loads(line)
            except ValueError:
                document = None
            yield file["file_path"], line_number, line, (
                document if isinstance(document, dict) else None
            )


def get_nested_value(document: object, path: str) -> object:
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    return document


def get_nested_text(document: object, path: str) -> str | None:
    value = get_nested_value(document, path)
    return None if value is None else str(value)


def cast_value(text: str | None, data_type: str) -> object:
    """Cast a raw CSV value to its silver-layer representation."""
    text = (text or "").strip(" ")
    if text in ("", "NULL", "N/A", "-"):
        return None
    if data_type in ("int", "bigint"):
        is_valid = re.fullmatch("[0-9]+", text) and int(text) < 2 ** (
            31 if data_type == "int" else 63
        )
        return int(text) if is_valid else None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if data_type == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    return text


def build_silver_rows(
    files: list[dict], feed: str, fields: dict[str, str], key: list[str]
) -> list[dict]:
    """Return the latest valid record for each key."""
    latest_by_key = {}
    for path, _, _, values in parse_csv_records(files, feed):
        row = {
            name: cast_value((values or {}).get(name), data_type)
            for name, data_type in fields.items()
        }
        if all(row[name] is not None for name in key):
            latest_by_key[tuple(row[name] for name in key)] = {
                **row,
                "source_file": path,
            }
    return list(latest_by_key.values())
