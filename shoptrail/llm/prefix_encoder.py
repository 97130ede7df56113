"""Byte-pair encoding by dynamic programming over prefixes, without replaying merges.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*, meaning that encoding the
pair's text yields the same two tokens (Berglund and van der Merwe, 2023). Every prefix of a valid encoding is
therefore valid, and exactly one of the tokens ending at a given position is compatible with the preceding encoding.
An Aho-Corasick automaton enumerates those tokens through its suffix links. Runtime is linear in the word's length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

# Code point offset that moves a word's last symbol past the byte alphabet if the vocabulary has an end-of-word marker.
_WORD_END_SHIFT = 0x1000


class PrefixEncoder:
    """BPE encoder for single words. Tokens are indexed internally by merge rank."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self._end_shift = _WORD_END_SHIFT if word_end else 0
        symbols = {name: name for name in vocabulary if len(name) == 1}
        symbols |= {
            name + word_end: self._mark_end(name)
            for name in symbols
            if name + word_end in vocabulary
        }
        ranks = {name: rank for rank, name in enumerate(symbols)}
        patterns = list(symbols.values())
        self._first_merged = len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            ranks[left + right] = self._merged[ranks[left], ranks[right]] = len(
                patterns
            )
            patterns.append(patterns[ranks[left]] + patterns[ranks[right]])
        self._parts = [None] * self._first_merged + list(self._merged)
        self._ids = [vocabulary[name] for name in ranks]
        self._sizes = [len(pattern) for pattern in patterns]
        self._compatible = lru_cache(maxsize=1 << 15)(self._stay_apart)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._reachable_tokens():
            self._automaton.add_word(patterns[token], token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of ``word``, which must be non-empty and use only the vocabulary's symbols."""
        sizes = self._sizes
        is_compatible = self._compatible
        last_tokens, prefix_length = [], 0
        for end, token in self._automaton.iter(self._mark_end(word)):
            if end == prefix_length and (
                sizes[token] > end
                or is_compatible(last_tokens[end - sizes[token]], token)
            ):
                last_tokens.append(token)
                prefix_length += 1
        ids, end = [], len(word) - 1
        while end >= 0:
            token = last_tokens[end]
            ids.append(self._ids[token])
            end -= sizes[token]
        return ids[::-1]

    def _mark_end(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)

    def _stay_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Return True if no merge with a rank below ``before`` applies across the boundary between two tokens.

        Undoes the tokens' merges in reverse order and checks each pair that is adjacent at the boundary. Merges of
        equal rank are applied leftmost first.
        """
        while self._merged.get((left, right), math.inf) >= before:
            if max(left, right) < self._first_merged:
                return True
            if left > right:
                before, left = left, self._parts[left][1]
            else:
                before, right = right + 1, self._parts[right][0]
        return False

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose text encodes to the token itself. Only these can appear in an encoding."""
        reachable = set(range(self._first_merged))
        for (left, right), token in self._merged.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, before=token)
            ):
                reachable.add(token)
        return reachable
