"""Token counting for a unigram tokenizer (Kudo, 2018) without materializing the tokens.

Aho-Corasick finds every vocabulary piece in a text. Viterbi then stores only the best score and its
token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import re
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from touchline.llm.rows import sanitize_text
from touchline.llm.workers import WordCache, make_batch_udf
from touchline.sources.files import Location

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


def count_tokens(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    output_column: str = "n_tokens",
) -> DataFrame:
    """Add or replace ``output_column`` with the token count of each full text's best segmentation.

    ``model_path`` points to a SentencePiece model, whose pieces and scores are used as a unigram
    vocabulary. If it was trained as BPE, its own encoder gives somewhat different counts. Null or
    empty text has 0 tokens, and BOS/EOS tokens are not counted. Rows are processed independently,
    so duplicates are preserved and there is no shuffle.
    """
    counter = UnigramCounter(Location(docs.sparkSession, model_path).read_bytes())
    count_udf = make_batch_udf(counter.count_all, "bigint")
    return docs.withColumn(output_column, count_udf(sanitize_text(text_column)))


class UnigramCounter:
    """Token counter that runs its own segmentation with a model's pieces, scores and normalizer.

    It follows the tokenizer's rules. Scores are summed in double precision, and ties are broken by
    the longest final piece. An out-of-vocabulary character may be treated as unknown, with a
    penalty. It then counts as one token per UTF-8 byte if the model has byte fallback; otherwise
    consecutive unknown characters count as a single token.
    """

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        self._scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = any(map(processor.is_byte, range(len(processor))))
        self._matcher = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        # If no piece crosses a word boundary, words can be counted independently and cached.
        self._by_word = _SPACE in self._scores and all(
            map(_WORD_PATTERN.fullmatch, self._scores)
        )
        self._cache = WordCache(self._viterbi)

    def count_all(self, texts: pa.Array) -> pa.Array:
        return pa.array([self.count(text) for text in texts.to_pylist()], pa.int64())

    def count(self, text: str) -> int:
        text = self._model.normalize(text)
        return sum(
            map(
                self._cache.__getitem__,
                _WORD_PATTERN.findall(text) if self._by_word else [text],
            )
        )

    def _viterbi(self, text: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # Matches are ordered by end position, then longest first.
        matches = self._matcher.iter(text)
        end, piece = next(matches, (None, None))
        for position, character in enumerate(text):
            best_score = -inf
            best_count = 0
            is_unknown = False
            while end == position:
                length, score = piece
                if (total := scores[-length] + score) > best_score:
                    best_score = total
                    best_count = counts[-length] + 1
                end, piece = next(matches, (None, None))
            unknown_total = scores[-1] + self._unknown_score
            if unknown_total > best_score and character not in self._scores:
                added_tokens = (
                    len(character.encode())
                    if self._has_bytes
                    else int(not prev_unknown)
                )
                best_score = unknown_total
                best_count = counts[-1] + added_tokens
                is_unknown = True
            scores.append(best_score)
            counts.append(best_count)
            prev_unknown = is_unknown
        return counts[-1]
