"""Test BPE encoding and decoding against the tokenizers library and a naive merge loop."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from touchline.llm import bpe, jobs
from touchline.llm.backtracking import BacktrackingEncoder
from touchline.operators.frames import create_small_dataframe

SPECIAL_TOKEN_TEXTS = [
    "<|endoftext|>",
    "a<|startoftext|>b <|endoftext|> <|ENDOFTEXT|> x</w> <|endof",
]


@pytest.fixture(scope="module", params=[jobs.BPE_VOCABULARY, "byte_bpe_50k.json"])
def path(request):
    return jobs.resolve_vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe.Encoder(json.loads(Path(path).read_text()))


def library_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def apply_merges(word: str, merges: list[tuple[int, int]]) -> list[int]:
    tokens = ["abc".index(letter) for letter in word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [3 + rank]
    return tokens


def test_sample_digests_match_reference_tokenizer(spark, sample, sample_documents):
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path(jobs.BPE_VOCABULARY))
    expected = []
    for row in sample_documents:
        ids, text = library_round_trip(tokenizer, row["text"])
        digests = (
            sha256(data).hexdigest() for data in (np.array(ids, "<u4"), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, sample)) == sorted(expected)


def test_edge_cases_and_special_tokens_match_reference_tokenizer(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, *SPECIAL_TOKEN_TEXTS, *SPECIAL_TOKEN_TEXTS]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    ).coalesce(1)
    expected = [(i, *library_round_trip(library, text)) for i, text in enumerate(texts)]
    for result_df in (
        bpe.decode(bpe.encode(docs, path), path),
        bpe.encode_and_decode(docs, path),
    ):
        assert (
            collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == expected
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_token_sequences_pack_to_empty_bytes(spark, texts):
    path = jobs.resolve_vocabulary_path(jobs.BPE_VOCABULARY)
    result_df = bpe.encode_and_decode(
        make_documents_df(spark, texts).coalesce(1), path, packed=True
    )
    assert collect_sorted_rows(result_df, "token_ids", "decoded") == [(b"", "")] * len(
        texts
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    text=st.text(
        st.characters(codec="utf-8") | st.sampled_from(" \n\t'sdAé\u0301\u00a01.")
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, text):
    assert (
        encoder.encode_all(pa.array([text]))[0].as_py()
        == library_round_trip(library, text)[0]
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    vocab = list("abc")
    merges = []
    while len(merges) < 30:
        left, right = (rng.randrange(min(len(vocab), 12)) for _ in range(2))
        if (token := vocab[left] + vocab[right]) not in vocab:
            vocab.append(token)
            merges.append((left, right))
    encoder = BacktrackingEncoder("abc", merges)
    for _ in range(100):
        word = "".join(rng.choices(vocab, k=rng.randint(0, 8)))
        assert encoder.encode(word) == apply_merges(word, merges)


def test_decode_handles_null_unknown_and_partial_ids(spark, path, library):
    sequences = [None, [], [None, 300, -4, 10**6, 301], [127]]
    df = create_small_dataframe(
        spark, list(enumerate(sequences)), "number int, token_ids array<int>"
    )
    actual = collect_sorted_rows(bpe.decode(df.coalesce(1), path), "number", "decoded")
    assert [text for _, text in actual] == library.decode_batch(
        [[], [], [300, 301], [127]]
    )


def test_rejects_unsupported_tokenizer(spark, path, tmp_path):
    config = json.loads(Path(path).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_documents_df(spark, []), str(tmp_path / "tokenizer.json"))
