"""Test that mixing meets targets, preserves inclusion probabilities and is partition-invariant."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_ordered_column,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.cube import run_flight_phase, run_landing_phase
from touchline.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    explode_copies,
    word_count,
)
from touchline.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[s]
        }
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_on_target(plan_df) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_df.select(
        "source", "size", "source_size", "target", "copies"
    ).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(abs(row.copies - rate) < 1 and row.copies <= 3 for row in rows)
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2 + 1e-6
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 2


def test_mix_meets_targets_on_sample_data(spark, sample, sample_documents):
    plan_df = jobs.source_mix(spark, sample)
    assert_on_target(plan_df)
    sizes = sorted(
        (row["doc_id"], len(row["text"].encode().split())) for row in sample_documents
    )
    assert collect_sorted_rows(plan_df, "doc_id", "size") == sizes


def test_word_count_handles_edge_case_texts(spark):
    counts = collect_ordered_column(
        make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("n", word_count("text")),
        "n",
    )
    assert counts == [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]


def test_mix_handles_skew_nulls_duplicates_and_capped_sources(at_scale):
    rng = random.Random(3)
    rows = [(doc_id, "hot", "w " * rng.randint(1, 80)) for doc_id in range(400)]
    rows += [(7, "hot", "same row")] * 300 + [
        (None, None, "w " * size) for size in range(90)
    ]
    rows += [
        (1, "Zero", None),
        (2, "é", "tiny"),
        (3, "", "w " * 900),
        (4, "😀", "w " * 30_000),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(at_scale, rows, DOCUMENT_SCHEMA),
        "size",
        "copies",
        "weight",
        "chance",
    )
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)), block_units=16)
    assert plan_df.count() == len(rows)
    assert_on_target(plan_df)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [(doc_id, "a", "w " * (1 + doc_id % 37)) for doc_id in range(300)]
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    weights_df = create_small_dataframe(spark, [("a", 1)], "source string, weight int")

    def collect_copy_counts(df, seed):
        plan_df = plan_mix(df, weights_df, share=0.5, seed=seed, block_units=64)
        return collect_sorted_rows(plan_df, "doc_id", "copies")

    assert (
        collect_copy_counts(docs.repartition(5), 0)
        == collect_copy_counts(docs.coalesce(1), 0)
        != collect_copy_counts(docs, 1)
    )


def test_mix_uses_custom_size_and_excludes_unweighted_sources(spark):
    docs = create_small_dataframe(
        spark, [(10, "a", "x"), (None, "a", "y"), (10, "b", "z")], DOCUMENT_SCHEMA
    )
    weights_df = create_small_dataframe(
        spark, [("a", 5.0), ("b", None)], "source string, weight double"
    )
    mixed_df = explode_copies(plan_mix(docs, weights_df, size=col("doc_id")))
    assert collect_sorted_rows(mixed_df, "text", "copy_no") == [
        ("x", 0),
        ("x", 1),
        ("y", 0),
        ("y", 1),
    ]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = np.array([90.0, 40, 40, 22, 9, 5, 5, 5, 5])
    probabilities = np.array([0.3, 0.5, 0.9, 0.2, 0.6, 0.4, 0.4, 1.0, 0.7])
    rng = np.random.default_rng(1)
    trials = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(2000)]
    )
    assert np.allclose(trials @ sizes, probabilities @ sizes)
    assert np.allclose(trials.sum(axis=1), probabilities.sum())
    assert np.count_nonzero(trials % 1, axis=1).max() <= 2
    assert np.abs(trials.mean(axis=0) - probabilities).max() < 0.04


def test_landing_phase_rounds_towards_total_size():
    assert run_landing_phase(
        np.array([1, 0.6, 0.6]), np.array([7.0, 10, 9])
    ).tolist() == [1, 1, 0]


def test_empty_input_returns_empty_mix(spark):
    docs = create_small_dataframe(spark, [], DOCUMENT_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).count() == 0
