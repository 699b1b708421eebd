"""Test embedding link counts and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_connected_components,
    fetch_duckdb_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.cover_tree import CoverTree, find_linked_node_pairs
from touchline.llm.embeddings import find_embedding_duplicates
from touchline.operators.frames import create_small_dataframe
from touchline.specs import render_spec_sql

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_clustered_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate vectors with exact duplicates, tight clusters and pairs near the threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dimensions))[rng.integers(-3, 8, count).clip(0)]
    noise = rng.choice([0, 0.01, 0.2, 0.3, 2], (count, 1)) * rng.normal(
        size=centres.shape
    )
    return (
        ((centres + noise) * rng.choice([1, 2], (count, 1)))
        .astype(np.float32)
        .astype(float)
    )


def brute_force_adjacency(
    left: np.ndarray, right: np.ndarray, min_cosine: float = 0.93
) -> np.ndarray:
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / norms >= min_cosine


@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.9999])
@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_traversal_covers_each_linked_pair_once(dimensions, min_cosine):
    left, right = map(
        CoverTree, np.split(generate_clustered_vectors(500, dimensions, seed=1), [200])
    )
    pair_counts = np.zeros((200, 300), int)
    for depth, a, b in find_linked_node_pairs(left, right, min_cosine):
        node_pairs = np.zeros((200, 300), int)
        node_pairs[a, b] = 1
        pair_counts += node_pairs[
            np.ix_(left.levels[depth].node_of, right.levels[depth].node_of)
        ]
    assert np.array_equal(
        pair_counts, brute_force_adjacency(left.vectors, right.vectors, min_cosine)
    )


def test_levels_are_nested_and_radii_halve():
    levels = CoverTree(generate_clustered_vectors(400, 5, seed=2)).levels
    for depth, level in enumerate(levels[1:], 1):
        assert level.radii.max() <= np.pi / 2**depth + 1e-6
        assert set(levels[depth - 1].centres) <= set(level.centres)


def test_tight_cluster_yields_single_node_pair():
    tree = CoverTree(1 + np.random.default_rng(0).normal(0, 0.01, (3000, 16)))
    assert sum(len(a) for _, a, _ in find_linked_node_pairs(tree, tree, 0.93)) == 1


@pytest.mark.parametrize(("dimensions", "cell_rows"), [(16, 4096), (3, 25), (16, 60)])
def test_components_are_independent_of_cell_size(at_scale, dimensions, cell_rows):
    vectors = generate_clustered_vectors(600, dimensions, seed=3)
    labels = np.arange(600) % 3 // 2
    adjacency = brute_force_adjacency(vectors, vectors) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(600), vectors.tolist(), labels.tolist(), strict=True))
    result_df = find_embedding_duplicates(
        create_small_dataframe(at_scale, rows, EMBEDDING_SCHEMA), cell_rows=cell_rows
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == expected


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 0.0], 1), (30, [1.0, -0.0], 1), (None, [3.0, 0.1], 1)]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA),
        "n_links",
        "kept",
        "component_id",
    )
    linked = [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert_same_rows(
        collect_sorted_rows(find_embedding_duplicates(vectors_df), *RESULT_COLUMNS),
        singletons + linked,
    )


def test_cosine_threshold_is_inclusive_and_labels_are_optional(spark):
    rows = [
        (1, [1, 0, 0, 0, 0, 0], 1),
        (2, [93, 36, 7, 2, 1, 1], 2),
        (3, [93, -36, 7, 2, 1, 2], 3),
    ]
    result_df = find_embedding_duplicates(
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA), label_column=None
    )
    assert collect_sorted_rows(result_df, "component_id") == [(1,), (1,), (3,)]


def test_job_matches_reference_sql(spark, sample, tmp_path):
    rows = [
        (i, vector, i % 2)
        for i, vector in enumerate(generate_clustered_vectors(150, 8, seed=4).tolist())
    ]
    create_small_dataframe(spark, rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    for source_dir in (sample, str(tmp_path)):
        expected = fetch_duckdb_rows(
            source_dir, "embeddings", render_spec_sql("embedding_duplicates")
        )
        assert_same_rows(
            collect_sorted_rows(jobs.embedding_duplicates(spark, source_dir)), expected
        )


def test_empty_input_returns_no_components(spark):
    assert (
        find_embedding_duplicates(
            create_small_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
