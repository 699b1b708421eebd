"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_ordered_column,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.hamming_trie import (
    Tries,
    choose_shared_block_count,
    find_hamming_edges,
)
from touchline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from touchline.operators.frames import create_small_dataframe


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = [" ".join(words[start : start + 3]).encode() for start in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate signed 64-bit fingerprints, each within a few bit flips of a cluster centre."""
    rng, fingerprints = random.Random(seed), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(6))):
        for _ in range(60):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    return sorted(fingerprints)


def test_groups_match_brute_force_on_sample_with_near_duplicates(
    spark, sample_documents, tmp_path
):
    texts = [row["text"] for row in sample_documents]
    texts += [
        f"{text} {generate_text(num_words, num_words)}"
        for text in texts[:40]
        for num_words in range(1, 6)
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(jobs.simhash_groups(spark, str(tmp_path))) == expected


def test_edge_case_fingerprints_match_reference(spark):
    actual = collect_ordered_column(
        make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("print", simhash("text")),
        "print",
    )
    assert [value % 2**64 for value in actual] == [
        plain_fingerprint(text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_traversal_finds_each_near_pair_once(distance):
    paths = np.sort(np.array(generate_clustered_fingerprints(distance)).view(np.uint64))
    gap_indices = np.arange(len(paths) - 1)
    batches = Tries(paths, np.ones(len(gap_indices), bool)).close_leaves(
        gap_indices, distance
    )
    actual = [
        tuple(sorted(pair)) for batch in batches for pair in paths[batch].T.tolist()
    ]
    assert sorted(actual) == brute_force_near_pairs(paths.tolist(), distance)


@pytest.mark.parametrize(
    ("distance", "pair_rows"), [(3, 10_000), (3, 15), (4, 10_000), (0, 10)]
)
def test_splitting_oversized_node_pairs_preserves_components(
    spark, distance, pair_rows
):
    fingerprints = generate_clustered_fingerprints(seed=1)
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node bigint"
    )
    edges = collect_sorted_rows(find_hamming_edges(nodes_df, distance, pair_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize(("shared", "pair_rows"), [(2, 10_000), (3, 10_000), (2, 20)])
def test_longer_shared_prefixes_preserve_components(spark, shared, pair_rows):
    fingerprints = generate_clustered_fingerprints(seed=2)
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node bigint"
    )
    edges = collect_sorted_rows(find_hamming_edges(nodes_df, 3, pair_rows, shared))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )


def test_shared_block_count_grows_with_fingerprint_count():
    assert [
        choose_shared_block_count(count, 3) for count in (0, 10**9, 10**11, 10**13)
    ] == [1, 1, 2, 3]


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (2, text_b),
        (None, text_c),
        (8, None),
        (7, " "),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string"),
        "component_id",
    )
    groups = collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 5), (2, 2), (5, 2), (5, 5), (7, 7), (8, 7)]


def test_deduplication_keeps_one_complete_row_per_group(at_scale):
    long_text = generate_text(3000, seed=1)
    other_text = generate_text(50, seed=2)
    rows = [
        (4, long_text),
        (4, long_text),
        (None, long_text),
        (9, long_text + " more"),
        (4, other_text),
        *[(None, "")] * 99,
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(at_scale, rows, "doc_id bigint, text string"),
        "_copy",
        "rank",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, ""),
        *sorted([(4, long_text), (4, other_text)]),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
