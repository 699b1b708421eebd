"""Generate random edge-case input tables that satisfy only the source data contracts.

Values are sampled from small pools, so ties, nulls, duplicates and orphaned foreign keys are
common, and the first value of each pool is a hot key. All content, including the corrupted text,
is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from random import Random

from tests.support.tables import day, make_landing_file, encode_utf16
from touchline.sources import schemas
from touchline.sources.landing import CSV_FEEDS

_TEAMS = [1, *range(2, 19), 0, -3, 2**40, None]
_PLAYERS = [
    "7",
    *map(str, range(8, 20)),
    "0",
    "007",
    "7 ",
    "",
    "coach-1",
    "7\n",
    "٧",
    None,
]
_NAMES = ["Zé", "Ze", "zé", "Ünal", "😀 Silva", "\uffee", " ", "", None]
_SEASONS = [2022, 2021, 2023, 2024, 2009, 12022, None]
_TOURNAMENTS = [1, 11, 0, None]
_GOALS = [1, 0, 0, 2, 3, None]
_INGESTION_TIMES = [
    day(1),
    day(2),
    day(8),
    day(8.000001),
    day(9),
    day(20),
    datetime(1969, 12, 31, 23, 59),
]
_KICK_OFFS = [
    day(1),
    day(1.5),
    day(2),
    day(8),
    day(30),
    datetime(2018, 11, 4, 0, 30),
    None,
]
_EVENT_KINDS = [
    ("Goal", "Normal Goal"),
    ("Goal", "Penalty"),
    ("Goal", "Own Goal"),
    ("Goal", "Missed Penalty"),
    ("Goal", None),
    ("goal", "Normal Goal"),
    ("Card", "Yellow Card"),
    ("Card", "Yellow Card"),
    ("Card", "Red Card"),
    ("Card", None),
    ("Subst", "Substitution 1"),
    ("Subst", None),
    ("Var", "Own Goal"),
    (None, "Penalty"),
]
_RAW_NUMBERS = [
    "1",
    "2",
    "3",
    " 4 ",
    "05",
    "6.0",
    "7.5",
    "-8",
    "+9",
    "1e1",
    "2\x00",
    "\ufeff3",
]
_RAW_NUMBERS += ["3000000000", "99999999999999999999", "NULL", "N/A", "-", "", "x"]
_RAW_VALUES_BY_TYPE = {
    "int": _RAW_NUMBERS,
    "bigint": _RAW_NUMBERS,
    "string": [
        "Brazil",
        " Match Finished",
        'São "P", SP',
        "null",
        "NULL",
        "\tx",
        "a\\",
        "😀",
        "",
    ],
    "boolean": ["true", "FALSE", " True ", "yes", ""],
    "date": ["2023-05-01", " 2024-02-29", "2023-02-29", "2023-5-1", "01/05/2023", ""],
    "timestamp_ntz": [
        "2021-05-30T16:00:00-03:00",
        "2021-12-31T23:30:00-00:45",
        "2021-01-01T00:00:00+05:30",
        "30/05/2021 19:00",
        "31/02/2021 19:00",
        "2021-05-30T16:00:00Z",
        "soon",
    ],
}


class _RandomSampler(Random):
    def pick(self, pool):
        """Return the first value with probability 1/3, otherwise a uniformly sampled value."""
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + [self.pick(rows) for _ in range(len(rows) // 3)]
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomSampler(seed)
    update_times = [*_INGESTION_TIMES, day(21), day(22), day(23)]
    match_versions = _generate_unique_keys(
        rng, 70, [*range(100, 135), None], update_times
    )
    event_versions = _generate_unique_keys(
        rng, 200, [*range(860, 940), None], [*update_times, None]
    )
    tournament_seasons = _generate_unique_keys(rng, 25, _TOURNAMENTS, _SEASONS)
    tables_allowing_duplicates = {
        "silver_teams": [
            _generate_dimension_row(rng, team_id=team)
            for team in _TEAMS
            if team not in (4, 5)
        ],
        "silver_stadiums": [
            _generate_dimension_row(rng, stadium_id=stadium)
            for stadium in (1, 2, 3, 0, None)
        ],
        "silver_tournaments": [
            _generate_dimension_row(rng, tournament_id=t, season_year=y)
            for t, y in tournament_seasons
        ],
        "silver_players": [_generate_player_snapshot(rng) for _ in range(120)],
        "silver_events": [
            _generate_event(rng, n, rng.pick([*_INGESTION_TIMES, None]))
            for n in range(900)
        ],
        "match_updates": [_generate_match(rng, *version) for version in match_versions],
        "event_updates": [_generate_event(rng, *version) for version in event_versions],
    }
    return {
        **{
            name: rng.with_copies(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
        "silver_matches": [
            _generate_match(rng, n, rng.pick(_INGESTION_TIMES)) for n in range(120)
        ],
        "bronze_matches": _generate_raw_records(
            rng, 90, lambda: _generate_raw_fields(rng, schemas.MATCH_FIELDS)
        ),
        "bronze_players": _generate_raw_records(
            rng, 90, lambda: {"payload": _generate_player_document(rng)}
        ),
        "bronze_events": _generate_raw_records(
            rng, 40, lambda: _generate_event_document(rng)
        ),
        "landing_files": _generate_landing_files(rng),
    }


def _generate_unique_keys(
    rng: _RandomSampler, num_samples: int, *pools: list
) -> list[tuple]:
    return list(dict.fromkeys(tuple(map(rng.pick, pools)) for _ in range(num_samples)))


def _generate_dimension_row(rng: _RandomSampler, **key) -> dict:
    text_columns = (
        "team_name",
        "stadium_name",
        "tournament_name",
        "country_name",
        "stadium_surface",
    )
    return {
        **key,
        **{name: rng.pick(_NAMES) for name in text_columns},
        **dict.fromkeys(["team_sk", "stadium_sk", "tournament_sk"], "stale"),
        "season_start": rng.pick([date(2022, 4, 1), None]),
        "is_current_season": rng.pick([False, True, None]),
        "source_file": "members.csv",
        "ingestion_date": rng.pick(_INGESTION_TIMES),
    }


def _generate_player_snapshot(rng: _RandomSampler) -> dict:
    return {
        "player_id": rng.pick(["7", "8", "9", "10", "11", "12", "007", "", None]),
        "player_name": rng.pick(_NAMES),
        "player_firstname": rng.pick(_NAMES),
        "player_age": rng.pick([20, 31, 200, None]),
        "is_injured": rng.pick([False, True, None]),
        "player_height_cm": rng.pick([180, 172, 18, None]),
        "player_weight_kg": rng.pick([75, 68, 750, None]),
        "player_nationality": rng.pick(["Brazil", "brazil", None]),
        "source_file": "players.json",
        "ingestion_date": rng.pick([*_INGESTION_TIMES, *map(day, range(-20, 0)), None]),
    }


def _generate_match(
    rng: _RandomSampler, match_id: int | None, ingestion_date: datetime
) -> dict:
    matchdays = [f"Regular Season - {n}" for n in (1, 2, "02", 7, 1000, "3\n")]
    row = {
        "match_id": match_id,
        "home_team_id": rng.pick(_TEAMS),
        "away_team_id": rng.choice(_TEAMS),
        "venue_id": rng.pick([1, 2, 3, 4, 0, None]),
        "tournament_id": rng.pick(_TOURNAMENTS),
        "match_season_year": rng.pick(_SEASONS),
        "match_date": rng.pick(_KICK_OFFS),
        "match_round": rng.pick([*matchdays, "Final", None]),
        "match_referee": rng.pick(
            ["Ávila", " ÁVILA , Brazil", "Bento", ", Brazil", "", None]
        ),
        **{
            name: rng.pick(_GOALS)
            for name in schemas.MATCH_FIELDS
            if name.endswith("goals")
        },
        "is_finished": rng.pick([True, True, True, True, False, None]),
        "ingestion_date": ingestion_date,
    }
    # Most events belong to these matches, so assign the team IDs that most events reference.
    if match_id in range(1, 12):
        row.update(home_team_id=1, away_team_id=2, is_finished=True, tournament_id=1)
    return row


def _generate_event(
    rng: _RandomSampler, event_id: int | None, ingestion_date: datetime | None
) -> dict:
    event_type, detail = rng.pick(_EVENT_KINDS)
    minute = rng.pick([45, 1, 15, 16, 60, 61, 90, 91, 0, -5, None])
    extra_time = rng.pick([0, 2, None])
    return {
        "event_sk": event_id,
        "match_src_id": rng.pick([1, *range(12), *range(100, 125, 2), 999, None]),
        "team_id": rng.pick([1, 2, 2, 2, rng.choice(_TEAMS)]),
        "player_id": rng.pick(_PLAYERS),
        "player_name": rng.pick(_NAMES),
        "assist_player_id": rng.pick([None, "99", *_PLAYERS]),
        "assist_player_name": rng.pick(_NAMES),
        "minute": minute,
        "extra_time": extra_time,
        "match_minute_abs": None if minute is None else minute + (extra_time or 0),
        "event_type": event_type,
        "event_detail": detail,
        "comments": rng.pick([None, "  ", "two\nlines"]),
        "source_file": rng.pick(["a.json", "b.json"]),
        "ingestion_date": ingestion_date,
    }


def _generate_raw_records(
    rng: _RandomSampler, num_records: int, make_fields
) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "source_file": rng.pick(["a", "b", "c"]),
            "ingestion_date": rng.pick(_INGESTION_TIMES),
            **make_fields(),
        }
        for record_id in range(num_records)
    ]


def _generate_raw_fields(rng: _RandomSampler, fields: dict[str, str]) -> dict[str, str]:
    return {
        name: rng.pick(_RAW_VALUES_BY_TYPE[data_type])
        for name, data_type in fields.items()
    }


def _generate_player_document(rng: _RandomSampler) -> str:
    player = {
        "id": rng.choice([*range(1, 20), "7", " 8 ", "007", "x", "-1", None]),
        "name": rng.pick(_NAMES),
        "Name": "not the name",
        "age": rng.pick([20, "21 years", "N/A", 3_000_000_000]),
        "birth": rng.pick(
            [
                {"date": rng.pick(_RAW_VALUES_BY_TYPE["date"]), "place": " Rio "},
                {},
                None,
            ]
        ),
        "height": rng.pick(["181 cm", " 181 CM", 181, "1.81", "tall", None]),
        "weight": rng.pick(["75kg", "", "-"]),
        "injured": rng.pick([False, True, "true", "maybe", None]),
    }
    return _maybe_corrupt(
        rng, json.dumps({"player": player}, ensure_ascii=rng.random() < 0.5)
    )


def _generate_event_document(rng: _RandomSampler) -> dict:
    def generate_participant() -> dict | None:
        return rng.pick(
            [{"id": rng.pick(_RAW_NUMBERS), "name": rng.pick(_NAMES)}, {}, None]
        )

    def generate_raw_event() -> dict:
        time = {"elapsed": rng.pick([45, -1, None]), "extra": rng.pick([None, 3])}
        return {
            "id": rng.choice([*_RAW_NUMBERS, *map(str, range(10, 30)), None]),
            "time": rng.pick([time, time, None]),
            **{role: generate_participant() for role in ("team", "player", "assist")},
            "type": rng.pick(["Goal", " card ", "N/A"]),
            "comments": rng.pick([None, " N/A ", "two\nlines"]),
        }

    raw_events = [generate_raw_event() for _ in range(5)]
    events = rng.pick([raw_events, [*raw_events, None, raw_events[0]], [], None])
    return {"match_id": rng.pick(_RAW_NUMBERS), "events": events}


def _maybe_corrupt(rng: _RandomSampler, document: str) -> str:
    corrupt_variants = [
        document[:-4],
        document + " x",
        document * 2,
        f"[{document}]",
        "null",
        "7",
        " ",
        "{}",
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.2 else document


def _generate_csv_lines(rng: _RandomSampler, feed: str) -> list[str]:
    def format_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    column_types = schemas.MATCH_FIELDS | schemas.TEAM_FIELDS | schemas.STADIUM_FIELDS
    column_types |= schemas.TOURNAMENT_FIELDS | {"remark": "string"}
    columns = [name for name in (*CSV_FEEDS[feed], "remark") if rng.random() < 0.95]
    columns.append(rng.choice(columns))
    rng.shuffle(columns)
    lines = [
        ",".join(format_field(rng.pick([name, name, name.upper()])) for name in columns)
    ]
    for _ in range(20):
        line = ",".join(
            format_field(rng.pick(_RAW_VALUES_BY_TYPE[column_types[name]]))
            for name in columns
        )
        corrupt_variants = [
            line + ",",
            line + '"',
            '"' + line,
            line.partition(",")[2],
            "",
            " ",
        ]
        lines.append(rng.choice(corrupt_variants) if rng.random() < 0.2 else line)
    return lines


def _generate_landing_files(rng: _RandomSampler) -> list[dict]:
    def generate_lines(feed: str) -> list[str]:
        if feed == "players":
            return [_generate_player_document(rng) for _ in range(15)]
        if feed == "events":
            return [
                _maybe_corrupt(rng, json.dumps(_generate_event_document(rng)))
                for _ in range(8)
            ]
        return _generate_csv_lines(rng, feed)

    files = [make_landing_file("unknown/0", "Matches", "match_id\n1\n")]
    for feed in (*CSV_FEEDS, "players", "events"):
        texts = [
            rng.pick(["", "\n", "\r\n\n"])
            + newline.join(generate_lines(feed))
            + rng.pick([newline, ""])
            for newline in ("\n", "\r\n", "\n", "\r\n")
        ]
        contents = [
            texts[0],
            encode_utf16(texts[0]),
            encode_utf16(texts[1]),
            b"\xef\xbb\xbf" + texts[2].encode(),
            texts[3],
            texts[3].encode() + b"\xff",
            encode_utf16(texts[3]) + b"\x00\xd8",
            generate_lines(feed)[0],
            "\r\n\n",
            b"",
            b"\xff\xfe",
        ]
        for index, content in enumerate(contents):
            files.append(
                make_landing_file(
                    f"{feed}/{index}", feed, content, rng.pick([1, 1.5, 2])
                )
            )
    return files
