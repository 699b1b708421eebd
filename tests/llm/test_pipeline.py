"""Test that each pipeline stage removes exactly the rows it is meant to filter out."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from touchline.operators.frames import create_small_dataframe
from touchline.sources.scratch import materialize

CLEAN_DOCS = [(i, generate_text(200, i), "aa", "ab"[i % 2], 0) for i in range(40)]
# 'zorbak' is a synthetic toxic term.
TOXIC_DOCS = [
    (i, f"{generate_text(200, i)} zorbak", "aa", "a", 0) for i in range(100, 108)
]
UNKNOWN_LANGUAGE_DOCS = [
    (200, None, "aa", "a", 0),
    (201, "1 2 3", "aa", "a", 0),
    (202, "Язык", None, "a", 0),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1].upper(), "aa", "b", 0),
    CLEAN_DOCS[1],
    (None, CLEAN_DOCS[2][1], None, None, None),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    docs = create_small_dataframe(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS,
        DOCUMENT_SCHEMA,
    )
    docs.coalesce(2).write.parquet(f"{source_dir}/documents.parquet")
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[:6]]
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


def test_stages_produce_expected_rows_and_match_full_run(spark, source):
    docs, ids_by_stage = spark.read.parquet(f"{source}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, source))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    non_toxic_ids, identified_ids, deduplicated_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )
    assert set(non_toxic_ids) == {
        row[0] for row in CLEAN_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS
    }
    assert set(identified_ids) == {row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS}
    assert deduplicated_ids == list(range(40))
    assert [
        sum(doc_id % 2 == source_index for doc_id in mixed_ids)
        for source_index in (0, 1)
    ] == [13, 27]
    assert encoded_ids == mixed_ids and docs.where("n_tokens < 200").isEmpty()
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, source)
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, source, name, stage):
    rows = [(i, text, "aa", None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    edge_case_df = create_small_dataframe(
        spark, [*rows, *rows[:5], (None,) * 5], DOCUMENT_SCHEMA
    ).coalesce(2)
    conflicting_df = with_conflicting_columns(
        edge_case_df, "toxicity", "lang_score", "size", "copies", "token_ids"
    )
    result_df = stage(spark, conflicting_df, source)
    assert result_df.collect()
    assert (
        result_df.dtypes == edge_case_df.dtypes
        or stage is corpus_pipeline.STAGES[-1][1]
    )
    assert (
        stage(
            spark, create_small_dataframe(spark, [], DOCUMENT_SCHEMA), source
        ).collect()
        == []
    )
