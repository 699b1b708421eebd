"""Linear-time byte-pair encoding of a single word, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore picks the longest token compatible with the previous one, and backtracks if there is none.
Each prefix has a unique encoding, so a position that has failed is never retried.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import ahocorasick

_NO_TOKEN = -1
_NO_MERGE = sys.maxsize
_TOKEN_BITS = 24
_PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE word encoder. Tokens are indexed in order: the ``alphabet``, then the ``merges``."""

    def __init__(self, alphabet: Sequence[str], merges: Sequence[tuple[int, int]]):
        self._symbols = len(alphabet)
        self._halves = [None] * len(alphabet) + list(merges)
        self._merged = {
            left << _TOKEN_BITS | right: token
            for token, (left, right) in enumerate(merges, len(alphabet))
        }
        self._compatible: dict[int, bool] = {}

        # A token is unreachable if earlier merges split its text differently before it can form.
        token_texts = list(alphabet)
        is_reachable = [True] * len(alphabet)
        for token, (left, right) in enumerate(merges, len(alphabet)):
            token_texts.append(token_texts[left] + token_texts[right])
            is_reachable.append(
                is_reachable[left]
                and is_reachable[right]
                and self._meet(left, right, token)
            )
        self._lengths = [len(text) for text in token_texts]
        vocab = {
            text: token for token, text in enumerate(token_texts) if is_reachable[token]
        }
        self._next_shorter = [
            _longest_proper_prefix(text, vocab) for text in token_texts
        ]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocab.items():
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a word as token indices. All of its characters must be in the alphabet."""
        lengths = self._lengths
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for last_index, token in self._matcher.iter(word):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens, dead_ends = [], set()
        position, candidate = 0, longest_match[0]
        while position < len(word):
            if candidate == _NO_TOKEN:
                dead_ends.add(position)
                candidate = tokens.pop()
                position -= lengths[candidate]
            end = position + lengths[candidate]
            if (
                end in dead_ends
                or tokens
                and not self._are_compatible(tokens[-1], candidate)
            ):
                candidate = self._next_shorter[candidate]
            else:
                tokens.append(candidate)
                position, candidate = end, longest_match[end]
        return tokens

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent. Cached lazily, as there are billions of pairs."""
        pair_key = left << _TOKEN_BITS | right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[pair_key] = self._meet(
                left, right, _NO_MERGE
            )
        return is_compatible

    def _meet(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the token boundary.

        Undoes both tokens' merges in reverse order to check every intermediate pair at the boundary.
        When two merges have the same rank, the leftmost applies first.
        """
        while self._merged.get(left << _TOKEN_BITS | right, _NO_MERGE) >= rank_limit:
            if max(left, right) < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def _longest_proper_prefix(text: str, vocab: dict[str, int]) -> int:
    for length in range(len(text) - 1, 0, -1):
        if text[:length] in vocab:
            return vocab[text[:length]]
    return _NO_TOKEN
