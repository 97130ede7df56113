"""Dictionary-encode the words in a batch of texts so that Python code runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.arrays import lengths_to_offsets, python_values, concat_ranges

CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_LENGTH = 24


@dataclass(frozen=True)
class Words:
    """A dictionary-encoded batch of tokenized texts.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, treating nulls as empty."""
        return cls.of_pieces(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def of_pieces(cls, word_lists: pa.ListArray) -> Words:
        """Build a batch from one list of words per text, dropping empty strings."""
        words = cls.of(word_lists.flatten(), word_lists.offsets.to_numpy())
        empty = np.flatnonzero(words.codes == pc.index(words.distinct, "").as_py())
        return cls(
            words.distinct,
            np.delete(words.codes, empty),
            words.offsets - np.searchsorted(empty, words.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word after lowercasing, stable across processes."""
        lowercased = python_values(pc.utf8_lower(self.distinct).cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )

    def expand(
        self, tokenize: Callable[[str], Sequence], token_type: pa.DataType | None = None
    ) -> Words:
        """Expand each word into zero or more tokens of ``token_type`` (string by default)."""
        token_lists = pa.array(
            list(map(tokenize, python_values(self.distinct))),
            pa.list_(token_type or pa.string()),
        )
        return self.replace(
            Words.of(token_lists.flatten(), token_lists.offsets.to_numpy())
        )

    def replace(self, replacements: Words) -> Words:
        """Replace each word with its tokens from ``replacements``, which holds one text per distinct word."""
        counts = np.diff(replacements.offsets)[self.codes]
        codes = replacements.codes[
            concat_ranges(replacements.offsets[self.codes], counts)
        ]
        return Words(
            replacements.distinct, codes, lengths_to_offsets(counts)[self.offsets]
        )

    def frequencies(
        self, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count words per group, given a group ID for each text.

        Returns parallel arrays of group IDs, codes and counts, sorted by (group ID, code).
        """
        vocab_size = max(len(self.distinct), 1)
        keys = (
            np.repeat(group_ids.astype(np.int64) * vocab_size, np.diff(self.offsets))
            + self.codes
        )
        keys, counts = np.unique(keys, return_counts=True)
        return *np.divmod(keys, vocab_size), counts


def memoize_short_words(
    tokenize: Callable[[str], Sequence],
) -> Callable[[str], Sequence]:
    """Wrap ``tokenize`` in an LRU cache shared across batches.

    Long words bypass the cache to bound memory: in languages written without spaces, a word may be a whole page.
    """
    cached_tokenize = lru_cache(CACHED_WORDS)(tokenize)
    return lambda word: (
        cached_tokenize(word) if len(word) <= MAX_CACHED_WORD_LENGTH else tokenize(word)
    )
