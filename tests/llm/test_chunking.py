"""Test that content-defined chunking matches a bytewise gear hash and is shift-resistant."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_ordered_column,
    generate_text,
    with_conflicting_columns,
)
from touchline.llm.chunking import (
    find_chunk_boundaries,
    chunk_fingerprint,
    compare_texts,
    fingerprint_to_hex,
)
from touchline.operators.frames import create_small_dataframe


def reference_chunks(data: bytes, target_size: int = 64) -> list[bytes]:
    gear_table = [xxh32_intdigest(bytes([byte])) for byte in range(256)]
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 2) + gear_table[byte]) % 2**32
        divisor = target_size * 4 if end - start <= target_size else target_size // 4
        is_boundary = (
            end - start >= target_size // 4 and rolling_hash < 2**32 // divisor
        )
        if is_boundary or end - start == target_size * 4 or end == len(data):
            chunks.append(data[start:end])
            start = end
    return chunks


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    texts_df = create_small_dataframe(spark, rows, "doc_id int, a string, b string")
    conflicting_df = with_conflicting_columns(texts_df, "a_fingerprint", "near_b")
    return collect_ordered_column(compare_texts(conflicting_df, "a", ["b"]), "near_b")


@pytest.mark.parametrize("normal", [16, 64, 512])
def test_boundaries_match_reference_rolling_hash(normal):
    for data in (
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, generate_text(5000, seed=1)]
    ):
        lengths = [len(chunk) for chunk in reference_chunks(data, normal)]
        assert np.diff(find_chunk_boundaries(data, normal)).tolist() == lengths


def test_chunk_sizes_cluster_around_target_size():
    sizes = np.diff(find_chunk_boundaries(generate_text(50_000, seed=2).encode()))
    assert 60 < sizes.mean() < 85 and sizes.std() < sizes.mean() / 2.5


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = generate_text(2000, seed=3)
    other = generate_text(2000, seed=4)
    pairs = [
        (text, text),
        (text, f"é {text}"),
        (text, other + text),
        (other + text, text),
    ]
    pairs += [(text, other), (text * 3, text)]
    expected = []
    for pair in pairs:
        left_chunks, right_chunks = (
            set(reference_chunks(side.encode())) for side in pair
        )
        expected.append(
            sum(map(len, left_chunks & right_chunks)) / sum(map(len, left_chunks))
        )
    assert compute_similarities(spark, pairs) == pytest.approx(expected)
    assert expected == pytest.approx([1, 1, 1, 0.5, 0, 1], abs=0.1)


def test_small_chunks_detect_partial_overlap_in_short_texts(spark):
    parts = [
        [generate_text(30, 3 * i + part)[:45] for part in range(3)] for i in range(20)
    ]
    rows = [
        (i, prefix + old_suffix, prefix + new_suffix, new_suffix)
        for i, (prefix, old_suffix, new_suffix) in enumerate(parts)
    ]
    texts_df = create_small_dataframe(
        spark, rows, "doc_id int, text string, edited string, other string"
    )
    actual = compare_texts(
        texts_df, "text", ["edited", "other"], normal_bytes=16
    ).collect()
    assert all(row.near_edited > 0.2 > row.near_other for row in actual)


def test_empty_text_matches_only_empty_text(spark):
    assert compute_similarities(
        spark, [(None, ""), ("", "x"), ("x", None), ("x", "x")]
    ) == [1, 0, 0, 1]


def test_only_equal_texts_have_equal_fingerprints(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2)
    ).repartition(3)
    fingerprints = collect_ordered_column(
        docs.withColumn("key", fingerprint_to_hex(chunk_fingerprint("text"))), "key"
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[0] == fingerprints[1] == ""
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )


def test_empty_input_returns_no_similarities(spark):
    assert compute_similarities(spark, []) == []
