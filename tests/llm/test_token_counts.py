"""Test unigram token counts against tokenizers and SentencePiece on the same pieces and scores."""

from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_ordered_column,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_rows
from touchline.llm import jobs
from touchline.llm.token_counts import UnigramCounter, count_tokens


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_vocabulary_path(jobs.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library_count(path):
    """A reference counter using tokenizers, which builds the full lattice for each entire text."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    tokenizer = Tokenizer(Unigram(pieces, model.unk_id(), byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")).ids)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a short length-delimited protobuf field."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model with ``<unk>``, the given pieces and no byte pieces."""
    unk_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + b"\x18\x02"
    )
    return unk_piece + b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score),
        )
        for piece, score in scores.items()
    )


def test_sample_counts_match_reference_tokenizer(
    spark, sample, sample_documents, library_count
):
    expected = sorted(
        (row["doc_id"], library_count(row["text"])) for row in sample_documents
    )
    assert collect_sorted_rows(jobs.unigram_token_counts(spark, sample)) == expected


def test_edge_case_counts_match_reference_tokenizer(spark, path, library_count):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "n_tokens"
    ).coalesce(1)
    assert (
        collect_ordered_column(count_tokens(docs, path), "n_tokens")
        == [*map(library_count, EDGE_CASE_TEXTS)] * 2
    )


def test_counts_match_sentencepiece_with_same_vocabulary(path, sample_documents):
    base_model = SentencePieceProcessor(model_file=path)
    normal_piece_ids = [
        piece_id
        for piece_id in range(3, len(base_model))
        if not base_model.is_byte(piece_id)
    ]
    # Clamp scores: SentencePiece sums in float32, so the -1e9 space score would round away others.
    model = build_unigram_model(
        {
            base_model.id_to_piece(i): max(base_model.get_score(i), -4e4)
            for i in normal_piece_ids
        }
    )
    counter = UnigramCounter(model)
    tokenizer = SentencePieceProcessor(model_proto=model)
    for row in sample_documents[:100]:
        for line in row["text"].splitlines():
            assert counter.count(line) == len(tokenizer.encode(line))


@pytest.mark.parametrize("letters", ["abc", "abc▁"])
@pytest.mark.parametrize("seed", range(5))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(letters, seed):
    rng = random.Random(seed)
    pieces = {
        "▁",
        *("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(25)),
    }
    # Scoring by length makes all complete segmentations tie.
    model = build_unigram_model({piece: -len(piece) for piece in sorted(pieces)})
    counter = UnigramCounter(model)
    tokenizer = SentencePieceProcessor(model_proto=model)
    for _ in range(300):
        text = "".join(rng.choices("aaabbbccc é", k=rng.randint(0, 40)))
        assert counter.count(text) == len(tokenizer.encode(text))


def test_empty_input_returns_no_counts(spark, path):
    assert count_tokens(make_documents_df(spark, []), path).collect() == []
