"""Texts to token ids and back, for byte-level BPE vocabularies in the ``tokenizer.json`` format.

Results equal those of the ``tokenizers`` library. It is used only to normalize and split words,
which depends on its Unicode tables; it is never given the vocabulary or the merges.
"""

from __future__ import annotations

import json
import re
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from touchline.functions.expressions import prevent_inlining
from touchline.llm.backtracking import BacktrackingEncoder
from touchline.llm.rows import column, sanitize_text, with_struct_fields
from touchline.llm.workers import WordCache, make_batch_udf
from touchline.sources.files import Location

# Code point offset that distinguishes an end-of-word symbol from the same byte elsewhere.
_WORD_END = 0x1000
_BEFORE_SPACES = re.compile(r"(?<=\S)(?= )")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add each text's token ids as an array, replacing any existing ``output_column``.

    No special tokens are added, and there is no truncation or padding. Special tokens that appear in
    the text map to their ids. Null or empty text yields an empty array. Rows are processed
    independently, so duplicates are preserved and there is no shuffle.
    """
    encoder = Encoder(read_tokenizer_config(docs.sparkSession, tokenizer_path))
    ids = make_batch_udf(encoder.encode_all, "array<int>")(sanitize_text(text_column))
    return docs.withColumn(output_column, prevent_inlining(ids))


def decode(
    df: DataFrame,
    tokenizer_path: str,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each id array, including special tokens, replacing any existing ``output_column``.

    Null and unknown ids are skipped, and a null array yields an empty string. If the config has no
    decoder, the result is the raw vocabulary tokens joined by spaces.
    """
    decoder = Decoder(read_tokenizer_config(df.sparkSession, tokenizer_path))
    return df.withColumn(
        output_column, make_batch_udf(decoder.decode_all, "string")(column(ids_column))
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` as ``encode`` and ``decode`` would, with one Python worker.

    ``packed`` returns the ids as little-endian 32-bit integers, the format training loaders read.
    """
    config = read_tokenizer_config(docs.sparkSession, tokenizer_path)
    round_trip = partial(
        _encode_and_decode_batch, Encoder(config), Decoder(config), packed
    )
    return_type = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    return with_struct_fields(
        docs, make_batch_udf(round_trip, return_type)(sanitize_text(text_column))
    )


def read_tokenizer_config(spark: SparkSession, path: str) -> dict:
    """Read a tokenizer config, rejecting unsupported options that would give incorrect results."""
    config = json.loads(Location(spark, path).read_text())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(added[flag] for added in config["added_tokens"])
    ]
    if "merges" not in model or last_step.get("type") != "ByteLevel":
        unsupported.append("a model other than byte-level BPE")
    if last_step.get("add_prefix_space"):
        unsupported.append("add_prefix_space")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {config['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"{path} uses what is not supported: {', '.join(unsupported)}")
    return config


class Encoder:
    """Encodes text by splitting it into segments at special tokens and spaces, then into words.

    Ids are cached per segment and per word, so 'Word' and 'word,' are each split once and the word
    they share is encoded once.
    """

    def __init__(self, config: dict):
        model = config["model"]
        suffix = model["end_of_word_suffix"]
        alphabet = {symbol: symbol for symbol in _byte_symbols()}
        if suffix:
            alphabet |= {
                symbol + suffix: chr(ord(symbol) + _WORD_END) for symbol in alphabet
            }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        tokens = [*alphabet, *map("".join, merges)]
        indices = {token: index for index, token in enumerate(tokens)}
        if len(indices) < len(tokens):
            raise ValueError(
                "several merges that make the same token are not supported"
            )
        self._words = BacktrackingEncoder(
            list(alphabet.values()),
            [(indices[left], indices[right]) for left, right in merges],
        )
        self._ids = [_pack_token_id(model["vocab"][token]) for token in tokens]
        self._end_shift = _WORD_END if suffix else 0

        self._special = {
            added["content"].encode(): _pack_token_id(added["id"])
            for added in config["added_tokens"]
        }
        special_pattern = b"|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._at_special = re.compile(b"(%s)" % (special_pattern or b"(?!)"))

        overrides = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        preprocessor = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._drops_spaces = not self._split(" \t\n\v\f\r")
        self._by_stretch = WordCache(self._encode_stretch)
        self._by_word = WordCache(self._encode_word)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        encoded = [
            self._encode_text(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4")
        )

    def _encode_text(self, text: bytes) -> bytes:
        lookup_ids = self._by_stretch.__getitem__
        return b"".join(
            self._special.get(part) or b"".join(map(lookup_ids, self._stretches(part)))
            for part in self._at_special.split(text)
        )

    def _stretches(self, text: bytes) -> list[bytes]:
        if self._drops_spaces:
            return text.split()
        return [segment.encode() for segment in _BEFORE_SPACES.split(text.decode())]

    def _encode_stretch(self, segment: bytes) -> bytes:
        return b"".join(
            [self._by_word[word] for word, _ in self._split(segment.decode())]
        )

    def _encode_word(self, word: str) -> bytes:
        tokens = self._words.encode(word[:-1] + chr(ord(word[-1]) + self._end_shift))
        return b"".join([self._ids[token] for token in tokens])

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return self._splitter.pre_tokenize_str(text)


class Decoder:
    """Decodes token ids using a single buffer of token bytes and an offset table indexed by id."""

    def __init__(self, config: dict):
        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(_byte_symbols())
        }
        is_raw = config["decoder"] is None
        bytes_by_id = {
            token_id: (
                token.encode()
                if is_raw
                else token.translate(symbol_to_byte).encode("latin-1")
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            added["id"]: added["content"].encode() for added in config["added_tokens"]
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self._offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        self._bytes = b"".join(token_bytes)
        self._separator = b" " if is_raw else b""

    def decode_all(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = np.append(
            0, pc.list_value_length(sequences).fill_null(0).to_numpy().cumsum()
        )
        vocab_size = len(self._offsets) - 1
        is_known = np.append(np.diff(self._offsets) > 0, False)[
            ids.clip(-1, vocab_size)
        ]
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        token_bytes = pa.Array.from_buffers(pa.binary(), vocab_size, buffers).take(
            ids[is_known]
        )
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


def _byte_symbols() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused one from U+0100."""
    unused = count(0x100)
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(unused))
        for b in range(0x100)
    ]


def _encode_and_decode_batch(
    encoder: Encoder, decoder: Decoder, packed: bool, texts: pa.Array
) -> pa.Array:
    ids = encoder.encode_all(texts)
    decoded = decoder.decode_all(ids)
    if packed:
        byte_offsets = pa.py_buffer(4 * ids.offsets.to_numpy())
        ids = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, byte_offsets, ids.buffers()[-1]]
        )
    return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])
