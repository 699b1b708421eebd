"""Entity resolution for player ids that refer to the same person.

To avoid pairwise comparisons, match keys are generated for each id. Ids that share a key are
linked unless their attributes conflict, and each connected component is one person.
"""

from __future__ import annotations

import re
import unicodedata
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import all_not_null, named_exprs
from touchline.operators.frames import union_all
from touchline.operators.graphs import connected_components
from touchline.operators.joins import lookup_join
from touchline.session import run_concurrently
from touchline.sources.inputs import read_tables
from touchline.sources.scratch import materialize

# Lowercase Latin letters made of a base letter with diacritics (accents, a stroke or a hook).
_LATIN_LETTER_PATTERN = re.compile(
    r"LATIN SMALL LETTER (?:DOTLESS )?([A-Z])(?: WITH .*)?"
)
_UNACCENTED_LETTERS = {
    letter: marked[1].lower()
    for letter in map(chr, range(0x80, 0x10000))
    if (marked := _LATIN_LETTER_PATTERN.fullmatch(unicodedata.name(letter, "")))
}
# Conventional ASCII transliterations for letters that have no base letter.
_TRANSLITERATIONS = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th", "ð": "d"}

# Out-of-range heights are data entry errors. One person's heights may differ by up to the max gap.
_VALID_HEIGHT_SQL = "if(player_height_cm BETWEEN 140 AND 220, player_height_cm, NULL)"
_MAX_HEIGHT_GAP_CM = 10

# The id without spaces and leading zeros; null for placeholders and non-numeric ids.
_NORMALIZED_ID_SQL = (
    r"nullif(regexp_extract(player_id, r'\A *0*([1-9][0-9]*) *\z'), '')"
)

_NAME_VARIANT_COLUMNS = ("player_id", "player_name", "team_id")


def resolve_player_identities(players: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per player id with its resolved person and the match rules that merged it.

    ``person_id`` is the person's lowest registered id, or their lowest id if none is registered.
    Unregistered ids that are non-numeric (coaches) or all zeros (unidentified) are excluded.
    """
    sightings = events.selectExpr(
        "player_id",
        "player_name",
        "if(event_detail = 'Own Goal', NULL, team_id) AS team_id",
        "match_src_id",
    )
    name_variants, entries = run_concurrently(
        players.sparkSession,
        [
            partial(_get_name_variants, sightings),
            partial(_get_registry_entries, players),
        ],
    )
    nodes = materialize(_build_id_nodes(players, name_variants))
    match_keys = union_all(
        [
            _build_numeric_id_match_keys(nodes),
            _build_registry_match_keys(entries),
            _build_club_match_keys(name_variants, sightings, nodes),
        ]
    )
    edges = materialize(_build_identity_edges(match_keys, nodes))
    components = connected_components(nodes, edges).selectExpr(
        "*", "component.player_id AS person_id"
    )
    id_counts = components.groupBy("person_id").agg(*named_exprs(id_count="count(*)"))
    merge_reasons = edges.groupBy(*named_exprs(player_id="a.player_id")).agg(
        *named_exprs(merged_by="array_join(sort_array(collect_set(kind)), ',')")
    )
    return lookup_join(
        lookup_join(components, id_counts, "person_id"), merge_reasons, "player_id"
    ).select(
        "player_id",
        "player_name",
        "is_registered",
        "person_id",
        "id_count",
        "merged_by",
    )


def _get_name_variants(sightings: DataFrame) -> DataFrame:
    """Return distinct names per numeric id and club, materialized so each is normalized once."""
    distinct = sightings.select(*_NAME_VARIANT_COLUMNS).distinct()
    normalized = distinct.selectExpr(
        "*",
        f"{_NORMALIZED_ID_SQL} AS number",
        f"{_normalize_name_sql('player_name')} AS name",
    )
    return materialize(normalized).where(all_not_null("number"))


def _get_registry_entries(players: DataFrame) -> DataFrame:
    """Return the normalized names and identifying attributes of each registered id."""
    attributes = ("player_birth_date", "player_nationality", "player_height_cm")
    distinct = (
        players.where(all_not_null("player_id"))
        .selectExpr(
            "player_id",
            "coalesce(concat(player_firstname, ' ', player_lastname), player_name) AS name",
            *attributes,
        )
        .distinct()
    )
    return materialize(
        distinct.selectExpr(
            "player_id", f"{_normalize_name_sql('name')} AS name", *attributes
        )
    )


def _build_id_nodes(players: DataFrame, name_variants: DataFrame) -> DataFrame:
    """Build a ``node`` per id that sorts registered ids first, then shorter ids before longer."""
    registered = players.where(all_not_null("player_id")).selectExpr(
        "player_id", "player_name", "true AS is_registered", "ingestion_date"
    )
    observed = name_variants.selectExpr(
        "player_id", "player_name", "false AS is_registered"
    )
    latest = named_exprs(best="max(struct(is_registered, ingestion_date, player_name))")
    ids = union_all([registered, observed]).groupBy("player_id").agg(*latest)
    return ids.selectExpr(
        "player_id", "best.player_name", "best.is_registered"
    ).selectExpr(
        "*",
        "struct(NOT is_registered AS is_inferred, length(player_id) AS size, player_id) AS node",
    )


def _build_match_keys(
    df: DataFrame,
    kind: str,
    key_columns: list[str],
    check_exprs: list[str],
    height_sql: str = "NULL",
) -> DataFrame:
    """Build match keys from ``key_columns``, with height and ``check_exprs`` to detect conflicts."""
    non_null = df.where(all_not_null(*key_columns))
    return non_null.selectExpr(
        "player_id",
        f"'{kind}' AS kind",
        f"concat_ws('|', {', '.join(f'string({name})' for name in key_columns)}) AS clue",
        f"int({height_sql}) AS height",
        *(f"string({sql}) AS check_{index}" for index, sql in enumerate(check_exprs)),
    )


def _build_numeric_id_match_keys(nodes: DataFrame) -> DataFrame:
    """Build match keys from normalized ids, so '00123' and '123 ' both match '123'."""
    return _build_match_keys(
        nodes.selectExpr("player_id", f"{_NORMALIZED_ID_SQL} AS number"),
        "padded_id",
        ["number"],
        [],
    )


def _build_registry_match_keys(entries: DataFrame) -> DataFrame:
    """Build match keys on (initial, surname, birth date) and (full name, nationality, height).

    The latter covers snapshots without a birth date. Conflicting given names (e.g. twins) or
    heights invalidate a birth date key. Conflicting nationalities split it by nationality.
    """
    name_parts = _split_name(entries)
    birth_key = ["initial", "surname", "player_birth_date"]
    return union_all(
        [
            _build_match_keys(
                name_parts,
                "birth",
                birth_key,
                ["given_name", "player_nationality"],
                _VALID_HEIGHT_SQL,
            ),
            _build_match_keys(
                name_parts,
                "birth",
                [*birth_key, "player_nationality"],
                ["given_name"],
                _VALID_HEIGHT_SQL,
            ),
            _build_match_keys(
                name_parts,
                "full_name",
                ["given_name", "surname", "player_nationality", "player_height_cm"],
                ["player_birth_date"],
            ),
        ]
    )


def _build_club_match_keys(
    name_variants: DataFrame, sightings: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build match keys on (club, initial, surname) to resolve ids that only appear in events.

    A key is invalid if it matches two registered players or two given names, or if two of its ids
    appear in the same match.
    """
    key_columns = ["team_id", "initial", "surname"]
    name_parts = _split_name(name_variants).where(all_not_null(*key_columns))

    def find_shared_keys(df: DataFrame, *group_columns: str) -> DataFrame:
        grouped = df.groupBy(*key_columns, *group_columns).agg(
            *named_exprs(are_two="min(number) <> max(number)")
        )
        return grouped.where("are_two").select(*key_columns).distinct()

    candidates = materialize(
        lookup_join(name_parts, find_shared_keys(name_parts), key_columns, "semi")
    )
    conflicting_keys = find_shared_keys(
        lookup_join(sightings, candidates, _NAME_VARIANT_COLUMNS, "inner"),
        "match_src_id",
    )
    eligible = lookup_join(candidates, conflicting_keys, key_columns, "anti")
    enriched = lookup_join(
        eligible, nodes.select("player_id", "is_registered"), "player_id"
    )
    return _build_match_keys(
        enriched, "club", key_columns, ["given_name", "if(is_registered, number, NULL)"]
    )


def _build_identity_edges(match_keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each shared match key without conflicts, build edges from its nodes to the lowest one."""
    keyed_nodes = materialize(
        lookup_join(match_keys, nodes.select("player_id", "node"), "player_id")
    )
    check_columns = [name for name in keyed_nodes.columns if name.startswith("check_")]
    is_consistent = " AND ".join(
        f"min({name}) <=> max({name})" for name in check_columns
    )
    is_consistent += (
        f" AND coalesce(max(height) - min(height), 0) <= {_MAX_HEIGHT_GAP_CM}"
    )
    key_groups = keyed_nodes.groupBy("kind", "clue").agg(
        *named_exprs(
            b="min(node)",
            is_trusted=f"min(player_id) <> max(player_id) AND {is_consistent}",
        )
    )
    edges = lookup_join(
        keyed_nodes, key_groups.where("is_trusted"), ["kind", "clue"], "inner"
    )
    return edges.selectExpr("node AS a", "b", "kind").distinct()


def _normalize_name_sql(name_sql: str) -> str:
    """Return SQL that lowercases a name, strips accents and separates words with single spaces."""
    unaccented = f"translate(lower({name_sql}), '{''.join(_UNACCENTED_LETTERS)}', '{''.join(_UNACCENTED_LETTERS.values())}')"
    for letter, replacement in _TRANSLITERATIONS.items():
        unaccented = f"replace({unaccented}, '{letter}', '{replacement}')"
    return rf"nullif(trim(regexp_replace(regexp_replace({unaccented}, r'\pM', ''), r'\PL+', ' ')), '')"


def _split_name(df: DataFrame) -> DataFrame:
    """Split each normalized multi-word ``name``; ``given_name`` is null if it is only an initial."""
    return df.where("contains(name, ' ')").selectExpr(
        "*",
        "left(name, 1) AS initial",
        "nullif(substring_index(name, ' ', 1), left(name, 1)) AS given_name",
        "substring_index(name, ' ', -1) AS surname",
    )


def player_duplicate_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve duplicate player ids, allowing for accents, initials and padded ids."""
    return resolve_player_identities(
        *read_tables(spark, source, "silver_players", "silver_events")
    )
