"""Tests for column expressions. All corrupted text and bytes are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from hashlib import md5
from itertools import product

import pytest
from pyspark.sql.functions import expr

from tests.support.plain_landing import split_csv, text_of
from tests.support.tables import create_isolated_session, encode_utf16
from touchline.functions import cleaning, formats, keys
from touchline.functions.expressions import text_literal
from touchline.operators.frames import create_small_dataframe


def evaluate(spark, expression, inputs, columns="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, columns)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            cleaning.clean_text,
            {
                " a b ": "a b",
                " N/A ": None,
                "-": None,
                "": None,
                "null": "null",
                "\ta": "\ta",
            },
        ),
        (cleaning.clean_miscoded_text, {"\ufeff 1\x002\x00": "12", "N\x00/A": None}),
        (
            cleaning.parse_integer,
            {
                "007": 7,
                "2147483648": None,
                "-1": None,
                "1.0": None,
                "1\n": None,
                "٧": None,
            },
        ),
        (
            cleaning.parse_whole_number,
            {"2.0": 2, "2": 2, "2.00": None, "2.5": None, ".0": None},
        ),
        (
            cleaning.parse_measure,
            {"181 cm": 181, "ca. 1.81": 1, "tall": None, "9" * 12: None},
        ),
        (cleaning.parse_flag, {"true": True, "false": False, "1": None}),
        (
            cleaning.parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2023-2-1": None,
                "2023": None,
            },
        ),
        (
            formats.first_line,
            {"\r\n\na,b\r\nc": "a,b", "a\rb": "a\rb", "\n\r\n": None, "": None},
        ),
        (formats.split_lines, {"a\r\n\nb\r": ["a", "", "b\r"], "a\r\r\n": ["a\r", ""]}),
    ],
)
def test_text_is_parsed_strictly(spark, function, cases):
    assert (
        dict(zip(cases, evaluate(spark, function("value"), cases), strict=True))
        == cases
    )
    assert evaluate(spark, function("value"), [None]) == [None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parse_utc_time_is_independent_of_session_time_zone(spark, zone):
    cases = {
        "2021-05-30T16:00:00-03:00": datetime(2021, 5, 30, 19),
        "2021-01-01T00:10:00+00:30": datetime(2020, 12, 31, 23, 40),
        "2021-01-01T00:10:00-00:30": datetime(2021, 1, 1, 0, 40),
        "04/11/2018 00:30": datetime(2018, 11, 4, 0, 30),
        "31/04/2021 19:00": None,
        "2021-05-30T24:00:00-03:00": None,
        "2021-05-30T16:00:00Z": None,
    }
    session = create_isolated_session(spark, {"spark.sql.session.timeZone": zone})
    assert evaluate(session, cleaning.parse_utc_time("value"), cases) == list(
        cases.values()
    )


def test_decode_text_matches_python_decoding(spark):
    fragments = [
        b"",
        b"a",
        b"\x00",
        b"\xc3\xa9",
        b"\xff",
        b"\x3d\xd8",
        b"\x00\xde",
        b"\xed\xa0\x80",
    ]
    boms = [b"", b"\xff\xfe", b"\xef\xbb\xbf"]
    contents = [
        b"".join(parts) for parts in product(boms, fragments, fragments, fragments)
    ]
    contents.append(encode_utf16("gol 😀\n" * 300_000))
    files_df = create_small_dataframe(
        spark, [(content,) for content in contents], "content binary"
    )
    with_encoding_df = files_df.withColumn(
        "encoding", formats.sniff_encoding("content")
    )
    decoded_rows = with_encoding_df.select(
        formats.decode_text("content", "encoding")
    ).collect()
    assert [row[0] for row in decoded_rows] == list(map(text_of, contents))


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," ', repeat=length)
    ]
    assert evaluate(spark, formats.parse_csv_fields("value"), lines) == list(
        map(split_csv, lines)
    )


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a""' * 200_000 + '",b'
    assert evaluate(spark, formats.parse_csv_fields("value"), [line]) == [
        ['a"' * 200_000, "b"]
    ]


def test_only_single_well_formed_json_object_is_accepted(spark):
    valid = ['{"id": 1}', ' {"id": "1", "other": [1, {}]} ', "{}"]
    invalid = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{}',
        "{},{}",
        "[{}]",
        "{'id': 1}",
        "7",
        "null",
    ]
    invalid += ['{"id": NaN}', '{"id": 01}', "{}]}", " "]
    is_object = formats.parse_json_object("value", "id string").isNotNull()
    assert evaluate(spark, is_object, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_surrogate_keys_hash_business_key_as_string(spark):
    business_keys = [(1, 2023), (None, 2023), (2023, None)]
    schema = "id bigint, year int"

    def hash_strings(*texts):
        return [text and md5(text.encode()).hexdigest() for text in texts]

    def evaluate_key(key_expr):
        return evaluate(spark, key_expr, business_keys, schema)

    assert evaluate_key(keys.surrogate_key("id")) == hash_strings("1", None, "2023")
    assert evaluate_key(keys.surrogate_key("id", "year")) == hash_strings(
        "1||2023", "||2023", "2023||"
    )
    assert evaluate_key(keys.legacy_composite_key("id", "year")) == hash_strings(
        "||12023", None, None
    )


def test_row_hash_changes_when_value_moves_between_columns(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    assert (
        len(set(evaluate(spark, keys.row_hash("x", "y"), rows, "x string, y string")))
        == 5
    )


def test_text_literal_preserves_quotes_and_backslashes(spark):
    assert evaluate(spark, expr(text_literal("d'Ávila\\n")), [None]) == ["d'Ávila\\n"]
